"""Tests for tree-reduced BPE, using tiktoken as the reference."""

import base64
import hashlib
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from availcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from availcast.llm.queries import byte_bpe_round_trip
from availcast.llm.tokenization import pack_ids, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_by_key, collect_rows

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def make_codec_and_reference(rank_data):
    entries = map(bytes.split, rank_data.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return BytePairCodec(rank_data), tiktoken.Encoding("test", **options)


@pytest.fixture(scope="module")
def public():
    return make_codec_and_reference(Path(vocabulary_path(RANK_FILE)).read_bytes())


def assert_same_ids(codec, reference, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_ids(reference.encode_ordinary(text)) for text in texts
    ]
    assert codec.decode_each(encoded) == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("ast e'.,\n\t1é  \x1c\x85_ "), min_size=1, max_size=4)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(public, texts):
    assert_same_ids(*public, texts)


def test_character_classes_match_tiktoken_across_unicode_versions(public):
    code_points = [*range(0x80, 0xD800, 7), *range(0xE000, 0x40000, 37), 0x558, 0x11DE0]
    assert_same_ids(*public, [f"{chr(code)}'s 1{chr(code)}'ll" for code in code_points])


@settings(deadline=None)
@given(
    st.lists(st.text("aeinst ").map(str.encode) | st.binary(), min_size=3, max_size=3)
)
def test_join_is_associative_and_has_identity(public, parts):
    codec, _ = public
    a, b, c = map(codec.tokens, parts)
    expected = codec.tokens(b"".join(parts))
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )
    assert codec.join((), expected) == codec.join(expected, ()) == expected


@pytest.mark.parametrize("seed", range(20))
def test_window_expansion_handles_random_merge_ranks(seed):
    rng = random.Random(seed)
    merged = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, 45)
    rank_data = b"".join(
        b"%s %d\n" % (base64.b64encode(t), rank) for rank, t in enumerate(tokens)
    )
    texts = [
        "".join(rng.choices(["a", "b", "ab" * 9, "a" * 17], k=size))
        for size in range(40)
    ]
    assert_same_ids(*make_codec_and_reference(rank_data), texts)


def test_documents_round_trip_without_truncation(spark, public, tmp_path):
    long_word = "".join(filter(str.isalpha, generate_text(20_000, 2)))
    texts = [*EDGE_CASE_TEXTS, generate_text(150_000, 1), long_word, " " * 9999]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {}
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = public[1].encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (pack_ids(ids), text.encode())
        )
        expected[doc_id] = (len(ids), *digests)
    result_df = byte_bpe_round_trip(spark, str(tmp_path))
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_stored_ids_decode_independently_of_encoding(spark):
    path = vocabulary_path(RANK_FILE)
    docs_df = make_documents_df(
        spark, ["héllo", "héllo"], [None, None], token_ids=[1, 2], decoded=[3, 4]
    )
    rows = collect_rows(decode_documents(encode_documents(docs_df, path), path))
    assert [row["decoded"] for row in rows] == ["héllo".encode()] * 2
    invalid_df = make_documents_df(spark, ["", ""], token_ids=[None, pack_ids([10**9])])
    assert collect_by_key(decode_documents(invalid_df, path), "doc_id", "decoded") == {
        0: b"",
        1: "�".encode(),
    }
    assert encode_documents(make_documents_df(spark, []), path).collect() == []
