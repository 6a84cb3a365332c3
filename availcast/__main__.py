"""Entry point for ``python -m availcast`` and ``spark-submit``."""

from availcast.cli import main

if __name__ == "__main__":
    main()
