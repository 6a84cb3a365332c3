"""Document similarity join on the Jaccard similarity of word n-grams.

Candidate pairs come from banded MinHash. They are pruned as in BayesLSH-Lite (Satuluri and
Parthasarathy, 2012): the hash values of a pair are compared 32 at a time, and the pair is dropped
as soon as the posterior probability that it reaches the threshold falls below a tolerance. The
remaining pairs are verified on their full sets of n-grams.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.llm.similarity import BLOCK_ROWS, PairSimilarity, link_similar
from availcast.llm.tasks import make_text_udf, clean_text
from availcast.llm.tiles import PairPredicate
from availcast.llm.words import split_words

# b-bit MinHash (Li and König, 2010): only one byte of each minimum is kept, so different minima
# collide with probability 1/256.
_N_HASHES = 192
_HASHES_PER_ROUND = 32
_CHANCE_AGREEMENT = 1 / 256

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 1 << 18

_SUMMARY_SCHEMA = pa.struct(
    {"digest": pa.binary(), "n_bytes": pa.int32(), "sketch": pa.binary()}
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    tolerance: float = 1e-7,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per integer key with ``n_links``, the number of other documents directly linked
    to it; ``class_id``, the smallest key in its connected component; and ``kept``, true for that
    smallest key. A pair below the threshold is never linked. ``miss_rate`` bounds the probability
    that a pair at the threshold shares no band, and ``tolerance`` is the posterior probability
    below which a pair is pruned. Both false negative rates fall steeply as similarity increases,
    and exact duplicates are always found.

    Shingles are word n-grams of the full text, split on ASCII whitespace, lowercased and stored as
    64-bit hashes. A text shorter than ``shingle_words`` is a single shingle. Null or blank texts
    have no shingles and are never linked. Rows with a null key are dropped, and duplicate keys are
    deduplicated by keeping the text with the lowest hash. Empty input gives empty output, and other
    columns are ignored.
    """
    items = docs.select(
        F.col(key).cast("long").alias("node"), clean_text(text).alias("content")
    )
    measure = ShingleJaccard(threshold, shingle_words, miss_rate, tolerance)
    return link_similar(items, measure, block_rows).select(
        F.col("node").alias(key),
        F.col("root").alias("class_id"),
        "n_links",
        (F.col("node") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **join_options: float
) -> DataFrame:
    """Keep one row, with all its columns, per near-duplicate cluster found by ``jaccard_join``.

    Rows with a null key cannot be linked and are all kept.
    """
    kept_keys = (
        jaccard_join(docs, key=key, text=text, **join_options)
        .filter("kept")
        .select(key)
    )
    row = F.struct(
        F.xxhash64(clean_text(text)).alias("version"), F.struct("*").alias("columns")
    )
    deduplicated = (
        docs.select(F.col(key).cast("long").alias("key"), row.alias("row"))
        .groupBy("key")
        .agg(F.min_by("row.columns", "row.version").alias("columns"))
        .join(kept_keys.toDF("key"), "key", "left_semi")
    )
    return deduplicated.select("columns.*").union(docs.filter(F.col(key).isNull()))


class ShingleJaccard:
    """Jaccard similarity of word shingles, as a measure for ``link_similar``."""

    def __init__(
        self, threshold: float, shingle_words: int, miss_rate: float, tolerance: float
    ) -> None:
        if not all(0 < value <= 1 for value in (threshold, miss_rate, tolerance)):
            raise ValueError(
                "The threshold, miss rate and tolerance must be above 0 and at most 1"
            )
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        self.threshold = threshold
        # Jaccard distance is a metric, so any two core members match by the triangle inequality.
        self.core_threshold = (1 + threshold) / 2
        self.shingle_words = shingle_words
        self.band_width = _choose_band_width(threshold, miss_rate)
        self.fewest_matches = [
            fewest_matches(n_compared, threshold, tolerance)
            for n_compared in range(_HASHES_PER_ROUND, _N_HASHES + 1, _HASHES_PER_ROUND)
        ]
        self._multipliers = (
            np.random.default_rng(0).integers(0, 2**32, _N_HASHES, np.uint32) | 1
        )

    def summary(self, content: Column) -> Column:
        return make_text_udf(self.summarise, _SUMMARY_SCHEMA)(content)

    def summarise(self, texts: pa.StringArray) -> list:
        shingles, counts = shingle_hashes(texts, self.shingle_words)
        ends = np.cumsum(counts)
        starts = ends - counts
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
            for start, end in zip(starts, ends)
        ]
        hashes32 = (shingles >> 32).astype(np.uint32)
        minhashes = np.zeros((_N_HASHES, len(texts)), np.uint32)
        permuted = np.empty_like(hashes32)
        non_empty = np.flatnonzero(counts)
        for row, multiplier in zip(minhashes, self._multipliers):
            np.multiply(hashes32, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, starts[non_empty])
        sketches = [row.tobytes() for row in minhashes.T.astype(np.uint8)]
        return [digests, pc.binary_length(texts), sketches]

    def buckets(self, summary: Column) -> Column:
        starts = range(0, _N_HASHES - self.band_width + 1, self.band_width)
        return F.array(
            *(F.substring(summary["sketch"], i + 1, self.band_width) for i in starts)
        )

    def screen(self, sketches: np.ndarray) -> PairPredicate:
        rounds = (
            sketches.reshape(len(sketches), -1, _HASHES_PER_ROUND)
            .transpose(1, 0, 2)
            .copy()
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passed = np.zeros(len(left), bool)
            active = np.arange(len(left))
            matches = np.zeros(len(left), np.uint8)
            for hashes, min_matches in zip(rounds, self.fewest_matches):
                is_equal = hashes.take(left[active], axis=0) == hashes.take(
                    right[active], axis=0
                )
                matches += np.einsum("ij->i", is_equal.view(np.uint8))
                active = active[matches >= min_matches]
                matches = matches[matches >= min_matches]
            passed[active] = True
            return passed

        return is_candidate

    def similarity(self, contents: pa.Array) -> PairSimilarity:
        sizes, bitsets = _build_shingle_bitsets(
            *shingle_hashes(contents, self.shingle_words)
        )

        def compute_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            n_shared = np.zeros(len(left), np.int64)
            step = max(_WORDS_PER_BATCH // bitsets.shape[1], 1)
            for i in range(0, len(left), step):
                intersection = (
                    bitsets[left[i : i + step]] & bitsets[right[i : i + step]]
                )
                n_shared[i : i + step] = np.bitwise_count(intersection).sum(axis=1)
            return n_shared / (sizes[left] + sizes[right] - n_shared)

        return compute_jaccard


def shingle_hashes(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    words = split_words(texts)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    positions = np.arange(len(words.codes)) + words.owners * width
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = words.folded_hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift - width]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 29
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    limits = np.cumsum(words.counts) - words.counts + counts
    return hashes[positions[np.arange(len(positions)) < limits[words.owners]]], counts


def fewest_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches in ``n_compared`` hashes for P(similar) >= ``tolerance``.

    Under a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior for the match
    rate. Its mass above p equals the probability of at most m successes in n + 1 trials at rate p.
    """
    rate = _hash_match_probability(threshold)
    posterior = 0.0
    for matches in range(n_compared):
        misses = n_compared + 1 - matches
        posterior += (
            math.comb(n_compared + 1, matches) * rate**matches * (1 - rate) ** misses
        )
        if posterior >= tolerance:
            return matches
    return n_compared


def _hash_match_probability(similarity: float) -> float:
    return similarity + (1 - similarity) * _CHANCE_AGREEMENT


def _choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` at the threshold, or else 1."""
    for width in range(_N_HASHES, 1, -1):
        if (1 - _hash_match_probability(threshold) ** width) ** (
            _N_HASHES // width
        ) <= miss_rate:
            return width
    return 1


def _build_shingle_bitsets(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of those shared with other texts."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = np.repeat(np.arange(len(counts)), counts)[order]
    is_new = np.r_[True, shingles[1:] != shingles[:-1]]
    is_distinct = is_new | np.r_[True, text_ids[1:] != text_ids[:-1]]
    is_new = is_new[is_distinct]
    text_ids = text_ids[is_distinct]
    is_shared = ~(is_new & np.r_[is_new[1:], True])
    bits = np.cumsum(is_new[is_shared]) - 1
    bitsets = np.zeros((len(counts), bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (text_ids[is_shared], bits // 64), 1 << (bits % 64).astype(np.uint64)
    )
    return np.bincount(text_ids, minlength=len(counts)), bitsets
