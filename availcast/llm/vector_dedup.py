"""Near-duplicate detection for embeddings using cosine similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.llm.binary_codes import BinaryCodes
from availcast.llm.similarity import BLOCK_ROWS, PairSimilarity, link_similar
from availcast.llm.tasks import make_batch_udf
from availcast.llm.tiles import PairPredicate

_BUCKET_ROWS = 64
_VECTORS_PER_BATCH = 2048

_SUMMARY_SCHEMA = pa.struct(
    {
        "digest": pa.binary(),
        "n_bytes": pa.int32(),
        "sketch": pa.binary(),
        "cells": pa.list_(pa.int64()),
    }
)


def deduplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    confidence: float = 4.0,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per integer key with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest key in its connected component) and ``kept`` (true for that key).

    Candidate pairs come from random-hyperplane LSH, with enough hash tables to keep the false
    negative rate at the threshold below ``miss_rate`` for any row count. The tables hold only
    binary codes. Each candidate is verified exactly, or dropped if its estimate is more than
    ``confidence`` standard errors below the threshold, so there are no false positives.

    Null, empty and zero vectors, and vectors with a null or non-finite component, are never
    linked. Neither are vectors of different dimensions. Rows with a null key are dropped, and
    duplicate keys resolve to the vector with the lowest hash. Empty input returns an empty result.
    Other columns are ignored.
    """
    items = vectors.select(
        F.col(key_col).cast("long").alias("node"), F.col(vector_col).alias("content")
    )
    measure = QuantisedCosine(threshold, vectors.count(), miss_rate, confidence, seed)
    return link_similar(items, measure, block_rows).select(
        F.col("node").alias(key_col),
        "n_links",
        F.col("root").alias("component_id"),
        (F.col("node") == F.col("root")).alias("kept"),
    )


class QuantisedCosine:
    """Cosine similarity measure for ``link_similar``."""

    def __init__(
        self,
        threshold: float,
        n_rows: int,
        miss_rate: float,
        confidence: float,
        seed: int,
    ) -> None:
        if not (0 < threshold < 1 and 0 < miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")
        self.threshold = threshold
        # Use half the threshold angle, since angular distance obeys the triangle inequality.
        self.core_threshold = math.cos(math.acos(threshold) / 2)
        self.confidence = confidence
        self.seed = seed
        self.planes = max(math.ceil(math.log2(max(n_rows, 1) / _BUCKET_ROWS)), 1)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** self.planes
        self.tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))

    def summary(self, content: Column) -> Column:
        def summarise_batches(vectors: pa.ListArray) -> Iterator[pa.StructArray]:
            for start in range(0, len(vectors), _VECTORS_PER_BATCH):
                yield self.summarise(vectors.slice(start, _VECTORS_PER_BATCH))

        return make_batch_udf(summarise_batches, _SUMMARY_SCHEMA)(content)

    def summarise(self, vectors: pa.ListArray) -> pa.StructArray:
        summaries = [(None,) * _SUMMARY_SCHEMA.num_fields] * len(vectors)
        dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
        for dim in np.unique(dims[dims > 0]):
            indices = np.flatnonzero(dims == dim)
            matrix = _as_matrix(vectors.take(indices))
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            if not is_valid.any():
                continue
            matrix = _rescale_rows(matrix[is_valid])
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            codes = BinaryCodes.encode(unit_vectors, self.seed).to_rows()
            for i, row, code, buckets in zip(
                indices[is_valid], matrix, codes, self._cells(unit_vectors)
            ):
                summaries[i] = (
                    xxhash.xxh3_128_digest(row),
                    row.nbytes,
                    code.tobytes(),
                    buckets,
                )
        return pa.array(summaries, _SUMMARY_SCHEMA)

    def buckets(self, summary: Column) -> Column:
        return summary["cells"]

    def screen(self, sketches: np.ndarray) -> PairPredicate:
        codes = BinaryCodes.from_rows(sketches)

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            margins = self.confidence * codes.deviations(left, right, self.threshold)
            return codes.estimates(left, right) + margins >= self.threshold

        return is_candidate

    def similarity(self, contents: pa.Array) -> PairSimilarity:
        matrix = _rescale_rows(_as_matrix(contents))
        norms = np.linalg.norm(matrix, axis=1)

        def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_unique, left_inverse = np.unique(left, return_inverse=True)
            right_unique, right_inverse = np.unique(right, return_inverse=True)
            products = (matrix[left_unique] @ matrix[right_unique].T)[
                left_inverse, right_inverse
            ]
            return products / (norms[left] * norms[right])

        return cosine_similarity

    def _cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute an LSH bucket id per table: the dimension, then one sign bit per hyperplane."""
        dim = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dim, self.planes])
        sign_bits = (
            unit_vectors @ rng.standard_normal((dim, self.planes)) > 0
            for _ in range(self.tables)
        )
        buckets = np.column_stack(
            [bits @ (1 << np.arange(self.planes)) for bits in sign_bits]
        )
        return buckets + (dim << self.planes)


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, with NaN for null components."""
    components = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return components.reshape(len(vectors), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two so norms cannot overflow or underflow. Cosines are unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
