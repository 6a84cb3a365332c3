"""Tests for sequence packing: comparison with exhaustive search and lossless token round trips."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from availcast import cli
from availcast.llm import queries
from availcast.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from availcast.llm.tokenization import Tokenizer, pack_ids, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_rows

VOCABULARY_FILE = "word_bpe_49k.json"
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4)


def count_gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 90))
def test_subset_sum_matches_exhaustive_search(histogram, capacity):
    choices = product(
        *(range(0, n * length + 1, length) for length, n in histogram.items())
    )
    subset = solve_subset_sum(histogram, capacity)
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


@settings(deadline=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_plan_uses_every_piece_once_in_bounded_steps(histogram, scale):
    histogram = {length: count * scale for length, count in histogram.items()}
    plan = list(plan_sequences(histogram, 40))
    used_counts = Counter()
    for combination, repeats in plan:
        assert sum(combination.elements()) <= 40
        used_counts.update(
            {length: copies * repeats for length, copies in combination.items()}
        )
    assert used_counts == histogram and len(plan) <= 6 * len(histogram)


def test_plan_finds_exact_fits_missed_by_best_fit_decreasing():
    assert (
        sum(repeats for _, repeats in plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2
    )


def test_packs_all_pieces_into_minimum_number_of_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, generate_text(30_000, 0)]
    texts += [generate_text(seed * 7 % 450, seed) for seed in range(300)]
    rows = collect_rows(
        queries.build_packing_manifest(
            make_documents_df(spark, texts, piece=[1] * len(texts))
        )
    )
    expected = {
        (doc_id, start // 2048, start, len(piece), zlib.crc32(pack_ids(piece)))
        for doc_id, token_ids in enumerate(
            reference_token_ids(VOCABULARY_FILE, texts, end_id=0)
        )
        for start in range(0, len(token_ids), 2048)
        for piece in [token_ids[start : start + 2048]]
    }
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows, 2048) == math.ceil(
        sum(r["length"] for r in rows) / 2048
    )


def test_sequences_preserve_tokens_for_null_and_duplicate_keys(spark):
    texts = ["one two three " * 9, None, "twice", "twice", "no key"]
    doc_ids = [1, 2, 3, 3, None]
    tokenizer = Tokenizer(spark, vocabulary_path(VOCABULARY_FILE), end_id=0)
    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, texts, doc_ids), tokenizer, 8), 8
    )
    pieces = [
        (member, row["token_ids"][4 * member["offset"] :][: 4 * member["length"]])
        for row in collect_rows(assemble_sequences(packed_df))
        for member in row["members"]
    ]
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for member, token_ids in sorted(pieces, key=lambda piece: piece[0]["piece"]):
        actual[member["doc_id"]] += token_ids
    for doc_id, token_ids in zip(
        doc_ids, reference_token_ids(VOCABULARY_FILE, texts, end_id=0)
    ):
        expected[doc_id] += pack_ids(token_ids)
    assert actual == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_skewed_and_invalid_lengths(spark):
    invalid_length = F.get(F.lit([None, 0, -1, 11]), F.col("id").cast("int"))
    length = (
        F.when(F.col("id") < 4, invalid_length)
        .when(F.col("id") % 3 == 0, 4)
        .otherwise(3)
    )
    pieces_df = spark.range(9004).select(
        "id", length.alias("length"), F.lit("x").alias("offset")
    )
    rows = collect_rows(
        pack_pieces(pieces_df.withColumn("rank", F.col("id")), 10, order=["id"])
    )
    assert sorted(row["rank"] for row in rows if row["sequence_id"] is None) == [
        0,
        1,
        2,
        3,
    ]
    assert count_gapless_sequences([row for row in rows if row["id"] >= 4], 10) == 3000


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).collect() == []


def test_cli_writes_sequences(spark, tmp_path):
    make_documents_df(spark, ["one two", "three"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cli.main(
        ["training_sequences", "--input", str(tmp_path), "--output", str(tmp_path)],
        [queries],
    )
    (row,) = collect_rows(
        spark.read.parquet(f"{tmp_path}/queries/training_sequences/v000001")
    )
    token_ids = reference_token_ids(VOCABULARY_FILE, ["one two", "three"], end_id=0)
    assert row["token_ids"] == b"".join(map(pack_ids, token_ids))
