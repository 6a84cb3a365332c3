"""``python -m availcast.llm``: run a corpus query by name."""

from availcast.cli import main
from availcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
