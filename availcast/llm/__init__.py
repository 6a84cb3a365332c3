"""Training corpus preparation: filtering, deduplication, tokenization and sequence packing.

Nothing else in the library depends on this subpackage.
"""

from availcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
