"""Tests for the Jaccard join, using all-pairs comparison of shingle sets as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from availcast.llm.jaccard import (
    ShingleJaccard,
    drop_near_duplicates,
    fewest_matches,
    jaccard_join,
)
from availcast.llm.queries import near_duplicate_documents, read_table
from availcast.llm.similarity import link_similar
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    brute_force_link_summary,
    generate_text,
)
from tests.support import collect_by_key, collect_rows


def brute_force_jaccard_links(texts, threshold=0.8, width=5):
    def get_shingles(text):
        words = (text or "").lower().encode().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {b" ".join(words[start : start + width]) for start in starts}

    def is_linked(a, b):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if not min_size or min_size / max_size < threshold:
            return False
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        return (
            intersection_size / (min_size + max_size - intersection_size) >= threshold
        )

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    return brute_force_link_summary(list(texts), is_linked)


def get_links_by_doc_id(result_df):
    return collect_by_key(result_df, "doc_id", "n_links", "class_id")


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = brute_force_jaccard_links(
        collect_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert get_links_by_doc_id(near_duplicate_documents(spark, sample_dir)) == expected
    assert sum(n_links > 0 for n_links, _ in expected.values()) > 100


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_skewed_groups_chains_shared_passages_and_edge_cases(spark):
    original = generate_text(120, 0)
    passage = generate_text(60, 1)
    long_text = generate_text(200_000, 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 100,
        original.upper().replace(" ", "\t "),
    ]
    texts += [replace_random_words(original, 1 + seed % 3, seed) for seed in range(120)]
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(3, 50)]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 200, 8)]
    # Sharing 80 of 100 shingles is exactly at the threshold; 79 is below it.
    texts += [make_numbered_words(1000, 1104), make_numbered_words(1000, 1084)]
    texts += [make_numbered_words(2000, 2104), make_numbered_words(2000, 2083)]
    texts += [
        long_text,
        replace_random_words(long_text, 1000, 0),
        f"{long_text[:600_000]} {generate_text(100_000, 3)}",
    ]
    doc_ids = random.Random(0).sample(range(-(10**15), 10**15), len(texts))
    actual = get_links_by_doc_id(
        jaccard_join(make_documents_df(spark, texts, doc_ids), block_rows=24)
    )
    assert actual == brute_force_jaccard_links(dict(zip(doc_ids, texts)))
    assert [actual[doc_id][0] for doc_id in doc_ids[-7:]] == [1, 1, 0, 0, 1, 1, 0]


def test_dense_cluster_is_linked_exactly_without_all_pairs_comparison(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def count_comparisons(compare):
        return lambda left, right: n_comparisons.add(len(left)) or compare(left, right)

    class CountingJaccard(ShingleJaccard):
        def screen(self, sketches):
            return count_comparisons(ShingleJaccard.screen(self, sketches))

        def similarity(self, contents):
            return count_comparisons(ShingleJaccard.similarity(self, contents))

    original = make_numbered_words(0, 200)
    near_duplicates = [replace_random_words(original, 1, seed) for seed in range(400)]
    borderline_texts = [make_numbered_words(0, 168), make_numbered_words(32, 200)]
    texts = [original, *near_duplicates, *near_duplicates[:30], *borderline_texts]
    items_df = make_documents_df(spark, texts).toDF("node", "content")
    result_df = link_similar(
        items_df, CountingJaccard(0.8, 5, 1e-4, 1e-7), block_rows=256
    )
    expected = brute_force_jaccard_links(dict(enumerate(texts)))
    assert collect_by_key(result_df, "node", "n_links", "root") == expected
    assert 0 < expected[len(texts) - 1][0] < len(near_duplicates)
    # Per text: one comparison in each of 32 bands, plus a few with the leader and borderline texts.
    assert n_comparisons.value < 50 * len(near_duplicates)


def test_custom_threshold_and_shingle_length(spark):
    texts = [
        replace_random_words(generate_text(40, seed % 5), seed % 9, seed)
        for seed in range(60)
    ]
    result_df = jaccard_join(
        make_documents_df(spark, texts), threshold=0.5, shingle_words=2
    )
    assert get_links_by_doc_id(result_df) == brute_force_jaccard_links(
        dict(enumerate(texts)), 0.5, 2
    )


@pytest.mark.parametrize("compared", [32, 96, 192])
def test_pruning_bound_is_where_posterior_crosses_tolerance(compared):
    rates = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        density = rates**matches * (1 - rates) ** (compared - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    min_matches = fewest_matches(compared, 0.8, 1e-4)
    assert compute_posterior(min_matches - 1) < 1e-4 <= compute_posterior(min_matches)


@pytest.mark.parametrize(("shared", "share_kept"), [(80, 1), (50, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, share_kept
):
    metric = ShingleJaccard(0.8, 5, 1e-4, 1e-7)
    starts = range(0, 200_000, 200)
    texts = [
        make_numbered_words(start, start + size + 4)
        for start in starts
        for size in (100, shared)
    ]
    *_, sketches = metric.summarise(pa.array(texts))
    sketches = np.array(list(map(list, sketches)), np.uint8)
    is_candidate = metric.screen(sketches)(
        np.arange(0, len(texts), 2), np.arange(1, len(texts), 2)
    )
    assert is_candidate.mean() == pytest.approx(share_kept, abs=0.002)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(100, 0)
    other_text = generate_text(100, 1)
    texts = [
        text,
        text,
        replace_random_words(text, 1, 0),
        other_text,
        other_text,
        None,
        text,
    ]
    doc_ids = [4, 4, 5, 6, 6, 7, None]
    docs_df = make_documents_df(
        spark,
        texts,
        doc_ids,
        kept=list("aabccde"),
        node=doc_ids,
        row=doc_ids,
        key=doc_ids,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row["kept"] for row in collect_rows(deduplicated_df)) == list("acde")


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)
