"""Quality rules for filtering out short or repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from availcast.llm.suffix_arrays import find_maximal_repeats, union_of_spans
from availcast.llm.tasks import with_text_results
from availcast.llm.words import Words, as_bytes, count_lines, split_words

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3

_SPAN_SCHEMA = pa.struct({"start": pa.int64(), "end": pa.int64()})
_METRICS_SCHEMA = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "longest_repeat": pa.int64(),
        "covered_fraction": pa.float64(),
        "repeat_spans": pa.list_(_SPAN_SCHEMA),
    }
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the quality rules. A value exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    min_passage_words: int = 10
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 250


def apply_quality_rules(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each full text, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Maximal repeats are found with a
    word-level suffix array; occurrences may overlap, and the first occurrence is also counted.

    - ``n_words``, ``word_chars``: number of words and total code points in those words
    - ``n_symbols``: number of characters from ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words within repeats of at least three words
    - ``longest_repeat``: length of the longest repeat, in words
    - ``repeat_spans``: union of repeats of at least ``min_passage_words``, as zero-based,
      half-open word ranges; ``covered_fraction``: fraction of ``word_chars`` in those spans
    - ``base_failed``: the word count is too low or the repeated-word percentage is too high
    - ``kept``: the base rules pass, and coverage and longest repeat are within their limits

    Null or empty texts get 0 for every metric and fail the rules. Rows are evaluated independently,
    including duplicates, and empty input gives empty output. Existing columns with the names above
    are overwritten; all others pass through unchanged. Memory use is linear in the longest text.
    """
    kernel = partial(_compute_text_metrics, min_passage_words=limits.min_passage_words)
    is_too_short = F.col("n_words") < limits.min_words
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > limits.max_repeat_word_percent * F.col("n_words")
    passes_rules = (
        ~(is_too_short | is_repetitive)
        & (F.col("covered_fraction") <= limits.max_covered_fraction)
        & (F.col("longest_repeat") <= limits.max_longest_repeat)
    )
    docs_with_metrics = with_text_results(docs, text_col, kernel, _METRICS_SCHEMA)
    return docs_with_metrics.withColumns(
        {"base_failed": is_too_short | is_repetitive, "kept": passes_rules}
    )


def _compute_text_metrics(texts: pa.StringArray, min_passage_words: int) -> list:
    words = split_words(texts)
    text_bytes = as_bytes(texts)
    starts, lengths = _find_repeats_within_texts(words)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        is_long_enough = lengths >= min_length
        return union_of_spans(
            len(words.codes), starts[is_long_enough], lengths[is_long_enough]
        )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    word_lengths = words.lengths()
    passage_mask = build_repeat_mask(min_passage_words)
    word_chars = words.totals(word_lengths)
    return [
        words.counts,
        word_chars,
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in text_bytes],
        [count_lines(text)[1] for text in text_bytes],
        words.totals(build_repeat_mask(_WINDOW_WORDS)),
        longest_repeat,
        words.totals(word_lengths * passage_mask) / np.maximum(word_chars, 1),
        _find_marked_spans(words, passage_mask),
    ]


def _find_repeats_within_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Find repeats with one suffix array per batch, using a disjoint symbol range for each text."""
    symbols = words.owners * len(words.vocabulary) + words.codes
    return find_maximal_repeats(np.r_[symbols, -1])


def _find_marked_spans(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Return each text's contiguous word spans where ``mask`` is true."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = (
        mask[1:] & mask[:-1] & (words.owners[1:] == words.owners[:-1])
    )
    first = np.flatnonzero(mask & ~continues_span[:-1])
    last = np.flatnonzero(mask & ~continues_span[1:])
    text_indices = words.owners[first]
    text_offsets = (np.cumsum(words.counts) - words.counts)[text_indices]
    spans = pa.StructArray.from_arrays(
        [first - text_offsets, last + 1 - text_offsets], fields=list(_SPAN_SCHEMA)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, range(len(words.counts) + 1)), spans
    )
