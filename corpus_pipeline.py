"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve their input columns, whatever their names. Null text is treated as
empty, nulls in other columns pass through, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.llm.jaccard import drop_near_duplicates
from availcast.llm.quality_classifier import score_quality
from availcast.llm.queries import (
    train_quality_classifier,
    build_packing_manifest,
    read_table,
)
from availcast.llm.repetition import apply_quality_rules
from availcast.llm.secret_scan import redact_secrets
from availcast.session import materialize_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rows that score below 0.7."""
    model = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_nest_source_row(docs), model)
        .filter(F.col("predicted") == 1)
        .select("row.*")
    )


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are empty, too short or repetitive."""
    return apply_quality_rules(_nest_source_row(docs)).filter("kept").select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        redacted_row = redacted_row.withField("n_chars", n_chars)
    return (
        redact_secrets(_nest_source_row(docs))
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_unrepetitive),
    ("near_duplicates", keep_one_of_each_class),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in ``row`` to avoid collisions with operator columns."""
    return docs.select("text", F.struct("*").alias("row"))
