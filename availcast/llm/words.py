"""Vectorised word splitting for batches of texts, backed by flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """Dictionary-encoded words, split on ASCII whitespace and flattened in text order."""

    vocabulary: pa.StringArray
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of each word's source text
    counts: np.ndarray  # word count per text

    def folded_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, stable across batches."""
        lowercased = as_bytes(pc.utf8_lower(self.vocabulary))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )
        return hashes[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)


def split_words(texts: pa.StringArray) -> Words:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces empty tokens.
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to Python bytes, several times faster than ``to_pylist``."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))
