"""Tests for the quality rules, using brute-force n-gram counts as the reference."""

import re
from collections import Counter
from itertools import count, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from availcast.llm.queries import read_table
from availcast.llm.repetition import RepetitionLimits, apply_quality_rules
from availcast.llm.suffix_arrays import (
    find_maximal_repeats,
    build_suffix_array,
    union_of_spans,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_by_key, collect_rows


def find_repeated_ngram_positions(items, n):
    ngrams = [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def longest_repeat(items):
    return next(n for n in count(1) if not find_repeated_ngram_positions(items, n)) - 1


def compute_reference_metrics(text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    covered = sorted(find_repeated_ngram_positions(words, 10))
    runs = [
        list(run)
        for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
    ]
    word_chars = sum(map(len, words))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(find_repeated_ngram_positions(words, 3)),
        "covered_fraction": sum(len(words[i]) for i in covered) / max(word_chars, 1),
        "repeat_spans": [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs],
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 6))
def test_maximal_repeats_cover_exactly_the_repeated_ngrams(items, n):
    symbols = np.array([*items, -1])
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: items[i:]
    )
    starts, lengths = find_maximal_repeats(symbols)
    covered = union_of_spans(len(items), starts[lengths >= n], lengths[lengths >= n])
    assert set(np.flatnonzero(covered)) == find_repeated_ngram_positions(items, n)
    assert lengths.max(initial=0) == longest_repeat(items)


def test_metrics_match_reference(spark, sample_dir):
    passage = generate_text(12, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{passage} <b>&</b> {generate_text(40, 2)} {passage}",
        f"{passage} {passage}",
        passage,
    ]
    sample_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    rows = collect_rows(
        apply_quality_rules(
            make_documents_df(spark, texts * 2).coalesce(1).union(sample_df)
        )
    )
    assert len(rows) == 2 * len(texts) + sample_df.count()
    for row in rows:
        expected = compute_reference_metrics(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_limits_are_inclusive(spark):
    def make_text(n_repeated, n_unique):
        words = [f"w{number:04d}" for number in range(n_repeated + n_unique)]
        return " ".join(words + words[:n_repeated])

    cases = {
        make_text(0, 50): (False, True),
        make_text(0, 49): (True, False),
        make_text(20, 60): (False, True),
        make_text(20, 59): (False, False),
        make_text(20, 40): (False, False),
        make_text(20, 39): (True, False),
        make_text(250, 2000): (False, True),
        make_text(251, 2000): (False, False),
    }
    result_df = apply_quality_rules(make_documents_df(spark, list(cases)))
    assert collect_by_key(result_df, "text", "base_failed", "kept") == cases
    lenient_limits = RepetitionLimits(
        1, 100, max_covered_fraction=1, max_longest_repeat=251
    )
    assert (
        apply_quality_rules(make_documents_df(spark, list(cases)), lenient_limits)
        .filter("NOT kept")
        .isEmpty()
    )


def test_long_text_is_measured_without_truncation(spark):
    passage = " ".join(f"c{number}" for number in range(300))
    texts = ["spam " * 1_000_000, f"{passage} {generate_text(200_000, 3)} {passage}"]
    actual = collect_by_key(
        apply_quality_rules(make_documents_df(spark, texts)),
        "doc_id",
        "longest_repeat",
        "kept",
    )
    assert actual == {0: (999_999, False), 1: (300, False)}


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = make_documents_df(
        spark, ["a b"], [None], KEPT=["x"], n_words=["y"], result=[7], **{"a.b": [1]}
    )
    (row,) = collect_rows(apply_quality_rules(docs_df))
    assert [row[name] for name in ("doc_id", "kept", "n_words", "result")] == [
        None,
        False,
        2,
        7,
    ]
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
