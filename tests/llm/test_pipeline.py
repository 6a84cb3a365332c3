"""Tests for the corpus pipeline stages. The low-quality texts and the credential are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text
from tests.support import collect_by_key, collect_rows

CLEAN_TEXTS = {key: generate_text(100 + key, key) for key in range(80)}
LOW_QUALITY_TEXTS = {
    key: generate_text(100, key).upper().replace(" ", "!!$$$ ")
    for key in range(100, 130)
}
LONG_TEXT = generate_text(900, 203)
INELIGIBLE_TEXTS = {
    200: None,
    201: "",
    202: generate_text(45, 202),
    203: f"{LONG_TEXT} {LONG_TEXT[:2000]}",
}
DUPLICATE_TEXTS = {
    300: CLEAN_TEXTS[1],
    301: replace_random_words(CLEAN_TEXTS[70], 1, 0),
}
TEXTS_WITH_SECRETS = {400: f"{generate_text(150, 400)} password=made-up-value"}
TEXTS = (
    CLEAN_TEXTS
    | LOW_QUALITY_TEXTS
    | INELIGIBLE_TEXTS
    | DUPLICATE_TEXTS
    | TEXTS_WITH_SECRETS
)


def write_tables(spark, data_dir, texts):
    keys = [*texts, *list(texts)[:1]]
    lengths = pa.array(
        [texts[key] and len(texts[key]) or None for key in keys], pa.int64()
    )
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "row", "n_secrets", "length"], lengths
    )
    docs_df = make_documents_df(
        spark,
        [texts[key] for key in keys],
        keys,
        n_chars=lengths,
        **conflicting_columns,
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("planted"), TEXTS)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, planted_dir):
    docs_df = input_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    dropped_by_stage = [LOW_QUALITY_TEXTS, INELIGIBLE_TEXTS, DUPLICATE_TEXTS, {}]
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df = stage(spark, docs_df, planted_dir).checkpoint()
        remaining_ids = {row.doc_id for row in docs_df.collect()}
        assert docs_df.dtypes == input_df.dtypes, name
        assert remaining_ids.isdisjoint(dropped) and remaining_ids >= {
            *CLEAN_TEXTS,
            *TEXTS_WITH_SECRETS,
        }, name
    expected_texts = CLEAN_TEXTS | {
        400: TEXTS_WITH_SECRETS[400].replace("made-up-value", "[REDACTED]")
    }
    assert collect_by_key(docs_df, "doc_id", "text", "n_chars", "kept") == {
        key: (text, len(text), len(TEXTS[key])) for key, text in expected_texts.items()
    }


def test_run_packs_only_clean_and_redacted_documents(spark, planted_dir):
    pieces = collect_rows(corpus_pipeline.run(spark, planted_dir))
    assert sorted(piece["doc_id"] for piece in pieces) == [
        *CLEAN_TEXTS,
        *TEXTS_WITH_SECRETS,
    ]


def test_run_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).collect() == []
