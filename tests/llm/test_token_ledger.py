"""Tests that ledger totals match a full recomputation after any sequence of batches."""

import random
from collections import Counter

import pytest

from availcast.llm.queries import token_totals
from availcast.llm.token_ledger import TokenLedger
from availcast.sources.filesystem import Journal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_by_key

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long, n_docs string"


def counts(spark, rows):
    return spark.createDataFrame(
        [(*row, "ignored") for row in rows], TOKEN_COUNTS_SCHEMA
    ).coalesce(2)


def totals(ledger):
    return {tuple(row[:3]): tuple(row[3:]) for row in ledger.totals().collect()}


def test_random_upserts_and_deletes_match_full_recomputation(spark, tmp_path):
    rng, state = random.Random(0), {}
    for batch_index in range(4):
        upserts = {
            (rng.randrange(40), rng.choice(["v1", "v2", None])): (
                rng.choice(["web", "web", "books", None]),
                rng.choice(["en", None]),
                rng.choice([0, None, rng.randrange(10**12)]),
            )
            for _ in range(50)
        }
        rows = [
            (key, source, lang, name, n)
            for (key, name), (source, lang, n) in upserts.items()
        ]
        deleted_ids = rng.sample(range(50), 8)
        state = {
            key: value
            for key, value in (state | upserts).items()
            if key[0] not in deleted_ids
        }

        ledger = TokenLedger(spark, str(tmp_path))
        deletes_df = make_documents_df(
            spark, [""] * 10, [*deleted_ids, deleted_ids[0], None]
        )
        assert ledger.commit(
            f"batch {batch_index}", counts(spark, rows * 2), deletes_df
        )
        assert not ledger.commit("batch 0", counts(spark, [(99, "web", "en", "v1", 5)]))
        if batch_index == 1:
            ledger.compact()

        n_docs, n_tokens = Counter(), Counter()
        for (_, name), (source, lang, n) in state.items():
            n_docs[source, lang, name] += 1
            n_tokens[source, lang, name] += n or 0
        assert totals(ledger) == {
            group: (n_docs[group], n_tokens[group]) for group in n_docs
        }


def test_commit_is_atomic_and_writes_incrementally(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    initial_df = counts(spark, [(key, "a", "en", "v", 2) for key in range(99)])
    TokenLedger(spark, str(tmp_path)).commit("load", initial_df)
    updates_df = counts(spark, [(0, "b", "en", "v", 5), (1, "a", "en", "v", 2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "add", raise_interrupted)
        TokenLedger(spark, str(tmp_path)).commit("move", updates_df)
    ledger = TokenLedger(spark, str(tmp_path))
    existing_paths = set(tmp_path.glob("data/*"))
    assert totals(ledger) == {("a", "en", "v"): (99, 198)}

    assert ledger.commit("move", updates_df)
    assert totals(ledger) == {("a", "en", "v"): (98, 196), ("b", "en", "v"): (1, 5)}
    new_paths = set(tmp_path.glob("data/*")) - existing_paths
    assert [spark.read.parquet(str(path)).count() for path in new_paths] == [2, 2]


def test_handles_null_ids_conflicting_rows_and_empty_batches(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit("nothing") and totals(ledger) == {}
    rows = [(key, "a", "en", "v", n_tokens) for key in (None, 1) for n_tokens in (3, 4)]
    ledger.commit("odd", counts(spark, rows))
    assert totals(ledger) == {("a", "en", "v"): (3, 11)}


def test_token_totals_match_tokenizer_and_are_idempotent(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 0)]
    sources = [None, *["web"] * len(EDGE_CASE_TEXTS)]
    docs_df = make_documents_df(
        spark, texts, source=sources, lang=sources, n_tokens=sources
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    n_tokens = sum(map(len, reference_token_ids("byte_bpe_50k.json", texts)))
    for _ in range(2):
        result_df = token_totals(spark, str(tmp_path), str(tmp_path))
        assert collect_by_key(result_df, "source", "n_docs", "n_tokens") == {
            None: (1, 0),
            "web": (10, n_tokens),
        }
