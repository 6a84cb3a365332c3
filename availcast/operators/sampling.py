"""Deterministic fixed-size sampling, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy

# Multiple of the sample size to keep as candidates for deduplication.
_OVERSAMPLING_FACTOR = 8


def sample_rows(
    df: DataFrame,
    n: int = policy.SAMPLE_ROWS,
    seed: int = policy.SAMPLE_SEED,
    key: str = "log_id",
) -> DataFrame:
    """Return the ``n`` rows with the lowest seeded key hashes, or all rows if there are fewer."""
    return df.orderBy(_sampling_hash(key, seed), key).limit(n)


def sample_distinct_rows(
    df: DataFrame,
    n: int = policy.SAMPLE_ROWS,
    seed: int = policy.SAMPLE_SEED,
    key: str = "log_id",
) -> DataFrame:
    """Apply ``sample_rows`` to the distinct rows without shuffling the full table.

    Duplicates have the same hash, so only rows that hash low enough to be sampled, plus a wide
    safety margin, need to be deduplicated.
    """
    key_count = df.agg(F.approx_count_distinct(key)).scalar()
    fraction = F.try_divide(F.lit(_OVERSAMPLING_FACTOR * (n + 16)), key_count)
    candidates = df.filter(_sampling_hash(key, seed) / 2.0**64 + 0.5 <= fraction)
    return sample_rows(candidates.distinct(), n, seed, key)


def _sampling_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)
