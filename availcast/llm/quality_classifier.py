"""Training and scoring for the document quality classifier."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from availcast.llm.quality_features import N_FEATURES, extract_document_features
from availcast.llm.tasks import (
    make_batch_udf,
    to_struct_array,
    slice_texts,
    clean_text,
    with_struct_fields,
)

# The prior assumes that 90% of documents are good.
_PRIOR_LOG_ODDS = math.log(9)

_SCORE_SCHEMA = pa.struct({"score": pa.float64()})
_FEATURES_SCHEMA = pa.struct(
    {"features": pa.list_(pa.int16()), "values": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and its input columns."""

    machine: FactorisationMachine
    text: str
    metadata: Sequence[Column]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 10_000,
    rank: int = 4,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a factorisation machine on hashed words, structure statistics and metadata.

    ``metadata`` holds expressions over ``docs`` that are treated as categorical features, with null
    as a category. ``labels`` marks keys as good (1) or bad (0). The model is fitted on the
    ``max_examples`` labelled keys with the smallest hashes, so at most that many feature rows are
    collected to the driver.

    Labels with a null key, a null value or no matching document are ignored. Multiple labels for a
    key are averaged, and documents are deduplicated by key, keeping the text that sorts first. With
    no training examples, every document scores 0.9.
    """
    sampled_labels = (
        labels.select(
            F.col(key).alias("key"), F.col(label).cast("double").alias("label")
        )
        .dropna()
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_examples)
    )
    examples = (
        docs.select(
            F.col(key).alias("key"), _build_input_struct(text, metadata).alias("inputs")
        )
        .join(F.broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select(
            "key",
            "label",
            make_batch_udf(_extract_feature_lists, _FEATURES_SCHEMA)("inputs").alias(
                "row"
            ),
        )
        .select("key", "label", "row.*")
        .toArrow()
        .sort_by("key")
    )
    rows = SparseRows(
        pc.list_flatten(examples["features"]).to_numpy(),
        pc.list_flatten(examples["values"]).to_numpy(),
        np.r_[0, np.cumsum(pc.list_value_length(examples["features"]).to_numpy())],
    )
    classifier = fit_factorisation_machine(
        rows, examples["label"].to_numpy(), N_FEATURES, rank, _PRIOR_LOG_ODDS
    )
    return QualityModel(classifier, text, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns to each document.

    ``score`` is the probability that the full text is good. ``predicted`` is 1 if the score is at
    least ``threshold``, and 0 otherwise.

    Requires no shuffle and runs in time linear in the text length. Null text is scored as an empty
    string. Rows are scored independently, so duplicates get the same score, and empty input gives
    empty output. Existing ``score`` and ``predicted`` columns are replaced; other columns pass
    through unchanged, including nulls.
    """
    classifier = model.machine

    def score_batch(inputs: pa.StructArray) -> Iterator[pa.StructArray]:
        return (
            to_struct_array([classifier.probabilities(rows)], _SCORE_SCHEMA)
            for rows in _extract_feature_rows(inputs)
        )

    scores = make_batch_udf(score_batch, _SCORE_SCHEMA)(
        _build_input_struct(model.text, model.metadata)
    )
    scored = with_struct_fields(docs, scores, _SCORE_SCHEMA.names)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_input_struct(text: str, metadata: Sequence[Column]) -> Column:
    hashes = F.array(
        *(F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    )
    return F.struct(
        clean_text(text).alias("text"), hashes.cast("array<long>").alias("metadata")
    )


def _extract_feature_rows(inputs: pa.StructArray) -> Iterator[SparseRows]:
    metadata = inputs.field("metadata").flatten().to_numpy().reshape(len(inputs), -1)
    for texts in slice_texts(inputs.field("text")):
        yield extract_document_features(texts, metadata[: len(texts)])
        metadata = metadata[len(texts) :]


def _extract_feature_lists(inputs: pa.StructArray) -> Iterator[pa.StructArray]:
    for rows in _extract_feature_rows(inputs):
        columns = (rows.features.astype(np.int16), rows.values)
        yield to_struct_array(
            [pa.ListArray.from_arrays(rows.offsets, c) for c in columns],
            _FEATURES_SCHEMA,
        )
