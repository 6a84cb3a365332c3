"""Find maximal repeats in a symbol sequence using a suffix array."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes
    that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        starts = suffix_array[tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of maximal repeat occurrences that together cover all repeats.

    Suffixes starting with the same repeat form a suffix array interval in which the longest common
    prefix (LCP) of adjacent suffixes is at least the repeat's length. The repeat is maximal if two
    adjacent suffixes are preceded by different symbols. Pairs preceded by the same symbol belong
    to a longer match, so only the remaining (irreducible) LCP values are computed. These sum to
    O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    suffix_array = build_suffix_array(symbols)
    first = symbols[suffix_array]
    preceding = symbols[suffix_array - 1]
    maximal_indices = np.flatnonzero(
        (first[1:] == first[:-1]) & (preceding[1:] != preceding[:-1])
    )
    left = suffix_array[maximal_indices]
    right = suffix_array[maximal_indices + 1]
    lengths = _common_prefix_lengths(symbols, left, right)
    return np.r_[left, right], np.r_[lengths, lengths]


def union_of_spans(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths of suffix pairs with the same first symbol, using doubling windows."""
    lengths = np.ones(len(left), np.int64)
    pending, width = np.arange(len(left)), 1
    while len(pending):
        window = np.arange(width, 2 * width)
        left_symbols = symbols.take(left[pending, None] + window, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[pending, None] + window, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending, width = pending[~has_mismatch], 2 * width
    return lengths
