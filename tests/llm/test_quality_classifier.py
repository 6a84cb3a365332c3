"""Tests for factorisation machine scores and gradients, and the classifier's held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from availcast.llm.factorisation import FactorisationMachine, SparseRows
from availcast.llm.quality_classifier import fit_quality_model, score_quality
from availcast.llm.queries import train_quality_classifier, quality_scores, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_by_key, collect_rows


def make_labels_df(spark, doc_ids, labels):
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "quality": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def compute_held_out_accuracy(spark, docs_df, labels, n_train, metadata=()):
    labels_df = make_labels_df(spark, range(n_train), labels[:n_train])
    model = fit_quality_model(docs_df, labels_df, metadata)
    predictions = collect_by_key(
        score_quality(docs_df, model, threshold=0.5), "doc_id", "predicted"
    )
    return np.mean([predictions[i] == labels[i] for i in range(n_train, len(labels))])


def test_linear_time_score_and_gradient_match_pairwise_sum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(4, 6)) * (rng.random((4, 6)) < 0.7)
    rows = SparseRows(
        dense.nonzero()[1], dense[dense != 0], np.r_[0, (dense != 0).sum(1).cumsum()]
    )
    labels = np.array([0, 1, 1, 0])
    params = rng.normal(size=(4, 6)) / 2

    def log_odds(p):
        pairs = combinations(range(6), 2)
        interactions = (
            p[1:, i] @ p[1:, j] * dense[:, i] * dense[:, j] for i, j in pairs
        )
        return 0.3 + dense @ p[0] + sum(interactions)

    def loss(p):
        return np.mean(np.logaddexp(0, log_odds(p)) - labels * log_odds(p))

    model = FactorisationMachine(0.3, params[0], params[1:])
    assert model.log_odds(rows) == pytest.approx(log_odds(params))
    deltas = np.eye(24).reshape(24, 4, 6) * 1e-6
    numerical_gradient = [
        (loss(params + delta) - loss(params - delta)) / 2e-6 for delta in deltas
    ]
    assert model.gradient(rows, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = collect_by_key(
        quality_scores(spark, sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    held_out_ids = [key for key in scores if zlib.crc32(str(key).encode()) % 4 == 2]
    assert held_out_ids == [key for key, (held_out, _, _) in scores.items() if held_out]
    labels = collect_by_key(
        labels_df.filter(F.col("doc_id").isin(held_out_ids)), "doc_id", "quality"
    )
    for label in (0, 1):
        assert (
            np.mean([scores[key][2] == label for key in labels if labels[key] == label])
            >= 0.9
        )

    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    masked_df = docs_df.withColumns(
        {"lang": F.lit("xx"), "source": F.lit(None)}
    ).repartition(5)
    model = train_quality_classifier(
        masked_df, labels_df.withColumn("quality", flipped_label)
    )
    retrained_scores = collect_by_key(
        score_quality(masked_df, model), "doc_id", "score"
    )
    assert retrained_scores == pytest.approx(
        {key: score for key, (_, score, _) in scores.items()}, abs=1e-12
    )


def test_learns_from_word_features_alone(spark):
    labels = [i % 2 for i in range(400)]
    texts = [
        f"{generate_text(40, i)} {'theory lemmas proofs' if label else 'casino payout offers'}"
        for i, label in enumerate(labels)
    ]
    assert (
        compute_held_out_accuracy(spark, make_documents_df(spark, texts), labels, 300)
        >= 0.95
    )


def test_learns_xor_feature_interaction(spark):
    forum, signed = np.random.default_rng(1).integers(0, 2, (2, 600))
    docs_df = make_documents_df(
        spark, [generate_text(30, n) for n in range(600)], forum=forum, signed=signed
    )
    metadata = [F.col("forum"), F.nullif(F.col("signed"), F.lit(0))]
    assert (
        compute_held_out_accuracy(
            spark, docs_df, (forum ^ signed).tolist(), 500, metadata
        )
        >= 0.95
    )


def test_handles_edge_case_documents_and_labels(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(900_000, 1), "twice", "twice", "no key"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None]
    docs_df = make_documents_df(
        spark, texts, doc_ids, score=["x"] * len(doc_ids), quality=[None, *doc_ids[1:]]
    )
    labels_df = make_labels_df(
        spark, [0, 3, 3, 4, 50, 99, None], [0, 0, 1, None, 1, 1, 1]
    )
    rows = collect_rows(score_quality(docs_df, fit_quality_model(docs_df, labels_df)))
    assert len(rows) == len(texts)
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows
    )
    for equivalent_texts in ([None, ""], ["twice"]):
        assert (
            len({row["score"] for row in rows if row["text"] in equivalent_texts}) == 1
        )


def test_all_documents_pass_with_empty_training_set(spark):
    docs_df = make_documents_df(spark, ["some text", None])
    model = fit_quality_model(docs_df, make_labels_df(spark, [], []))
    assert collect_by_key(
        score_quality(docs_df, model), "doc_id", "score"
    ) == pytest.approx({0: 0.9, 1: 0.9})
    assert score_quality(make_documents_df(spark, []), model).collect() == []
