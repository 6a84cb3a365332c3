"""Feature extraction for the quality classifier: document structure, hashed words and metadata."""

import string

import numpy as np
import pyarrow as pa

from availcast.llm.factorisation import SparseRows
from availcast.llm.words import Words, as_bytes, count_lines, split_words

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]\\^~=_@",
)
_CLASS_MEMBERS = np.array(
    [[chr(byte) in members for members in _CHARACTER_CLASSES] for byte in range(256)],
    float,
)

# Each statistic is thermometer-encoded over the range 0 to 1, which lets linear weights learn a
# piecewise linear response.
_THERMOMETER_STEPS = 10
_N_STATISTICS = 7 + len(_CHARACTER_CLASSES)

_N_STRUCTURE_FEATURES = 1 + _N_STATISTICS * _THERMOMETER_STEPS
_WORD_BUCKETS = 1 << 13
_METADATA_BUCKETS = 1 << 10
N_FEATURES = _N_STRUCTURE_FEATURES + _WORD_BUCKETS + _METADATA_BUCKETS


def extract_document_features(
    texts: pa.StringArray, metadata: np.ndarray
) -> SparseRows:
    """Return one feature row per full text. ``metadata`` holds each text's hashed categories."""
    words = split_words(texts)
    structure = _thermometer_encode(_structure_statistics(texts, words))
    text_ids, feature_ids = np.nonzero(structure)
    buckets = (words.folded_hashes() % _WORD_BUCKETS).astype(np.int64)
    word_indices, term_counts = np.unique(
        words.owners * N_FEATURES + _N_STRUCTURE_FEATURES + buckets, return_counts=True
    )
    metadata_features = (
        _N_STRUCTURE_FEATURES + _WORD_BUCKETS + metadata % _METADATA_BUCKETS
    )
    metadata_indices = np.unique(
        np.arange(len(texts))[:, None] * N_FEATURES + metadata_features
    )

    flat_indices = np.r_[
        text_ids * N_FEATURES + feature_ids, word_indices, metadata_indices
    ]
    # Square roots of relative term frequencies have unit L2 norm, regardless of text length.
    word_values = np.sqrt(term_counts / words.counts[word_indices // N_FEATURES])
    values = np.r_[
        structure[text_ids, feature_ids], word_values, np.ones(len(metadata_indices))
    ]
    order = np.argsort(flat_indices, kind="stable")
    flat_indices = flat_indices[order]
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * N_FEATURES)
    return SparseRows(
        flat_indices % N_FEATURES, values[order].astype(np.float32), offsets
    )


def _structure_statistics(texts: pa.StringArray, words: Words) -> np.ndarray:
    encoded = as_bytes(texts)
    n_words = np.maximum(words.counts, 1)
    n_lines, repeated_lines = np.array([count_lines(text) for text in encoded]).T
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    class_ratios = (
        byte_counts @ _CLASS_MEMBERS / np.maximum(byte_counts.sum(axis=1), 1)[:, None]
    )

    vocab_size = max(len(words.vocabulary), 1)
    flat_indices, term_counts = np.unique(
        words.owners * vocab_size + words.codes, return_counts=True
    )
    text_ids = flat_indices // vocab_size
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, text_ids, term_counts)
    lengths = words.lengths()
    return np.column_stack(
        [
            np.log2(1 + words.counts) / 10,
            words.totals(lengths) / n_words / 15,
            words.totals(lengths <= 3) / n_words,
            np.bincount(text_ids, minlength=len(texts)) / n_words,
            max_term_counts / n_words,
            np.log2(1 + words.counts / np.maximum(n_lines, 1)) / 10,
            repeated_lines / np.maximum(n_lines, 1),
            np.sqrt(class_ratios),
        ]
    )


def _thermometer_encode(statistics: np.ndarray) -> np.ndarray:
    """Thermometer-encode each statistic, prepending a constant feature so that no row is empty."""
    encoded = np.clip(
        statistics[:, :, None] * _THERMOMETER_STEPS - np.arange(_THERMOMETER_STEPS),
        0,
        1,
    )
    return np.column_stack(
        [np.ones(len(statistics)), encoded.reshape(len(statistics), -1)]
    )
