"""Lossless round-trip tests for Elias-Fano encoding and token files."""

import math
import mmap
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from availcast.llm.elias_fano import EliasFano
from availcast.llm.queries import token_file_export
from availcast.llm.token_files import (
    read_token_files,
    with_corpus_start,
    write_token_files,
)
from availcast.llm.token_shards import TokenShard, build_shard
from availcast.llm.tokenization import Tokenizer, pack_ids, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_by_key, collect_rows

VOCABULARY_FILE = "byte_bpe_50k.json"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=40),
    st.integers(1, 12),
)
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values * repeats)
    restored = EliasFano.from_buffer(
        b"pad" + EliasFano.encode(values).to_bytes() + b"\xff", 3
    )
    assert list(restored) == values


def test_elias_fano_is_within_one_bit_per_offset_of_optimal():
    end_offsets = np.random.default_rng(0).geometric(1 / 1400, 5000).cumsum()
    encoded = EliasFano.encode(end_offsets)
    min_bits = math.log2(math.comb(int(end_offsets[-1]), len(end_offsets)))
    assert list(
        encoded
    ) == end_offsets.tolist() and 8 * encoded.nbytes < min_bits + len(end_offsets)
    with pytest.raises(ValueError, match="never fall"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize(("largest_id", "id_bytes"), [(65_535, 2), (65_536, 4)])
def test_shard_lookup_by_index_and_key(largest_id, id_bytes):
    keys = [None, -(2**63), 7, 7, 2**63 - 1]
    ids = [[1], [], [largest_id, 0], [5], [6, 7, 8]]
    shard = TokenShard(build_shard(0, keys, list(map(pack_ids, ids))))
    assert [(shard.key(i), shard[i].tolist()) for i in range(len(shard))] == list(
        zip(keys, ids)
    )
    assert [list(shard.find(key)) for key in (7, 8)] == [[2, 3], []]
    assert shard.header.id_bytes == id_bytes
    with pytest.raises(ValueError, match="Not a file of token ids"):
        TokenShard(bytes(100))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_export_round_trips_all_documents_in_key_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 0),
        *(generate_text(seed % 40, seed) for seed in range(500)),
    ]
    keys = sorted(random.Random(0).sample(range(-(10**12), 10**12), len(texts)))
    make_documents_df(spark, texts, keys, start=keys).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids = reference_token_ids(VOCABULARY_FILE, texts, end_id=2)
    starts = accumulate(map(len, ids), initial=0)
    expected = {
        k: (s, len(i), zlib.crc32(pack_ids(i))) for k, s, i in zip(keys, starts, ids)
    }
    result_df = token_file_export(spark, str(tmp_path))
    assert (
        collect_by_key(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_small_shards_with_null_and_duplicate_keys_can_be_memory_mapped(
    spark, tmp_path
):
    keys = [None, None, 1, *[2] * 30, 3]
    output_dir = str(tmp_path)
    tokenizer = Tokenizer(spark, vocabulary_path(VOCABULARY_FILE))
    write_token_files(
        make_documents_df(spark, ["a b c"] * 34, keys),
        tokenizer,
        output_dir,
        shard_tokens=10,
    )
    rows = collect_rows(
        with_corpus_start(read_token_files(spark, output_dir), output_dir).orderBy(
            "start"
        )
    )
    assert [(row["doc_id"], row["start"]) for row in rows] == list(
        zip(keys, range(0, 102, 3))
    )

    index = collect_rows(
        spark.read.parquet(f"{output_dir}/index").orderBy("first_token")
    )
    assert len(index) >= 9 and index[-1]["last_key"] == 3
    with open(tmp_path / "shards" / index[-1]["file_name"], "rb") as file:
        shard = TokenShard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    assert [shard[i].tolist() for i in shard.find(3)] == reference_token_ids(
        VOCABULARY_FILE, ["a b c"]
    )


def test_export_accepts_empty_corpus_and_rejects_existing_output(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_file_export(spark, str(tmp_path), str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_file_export(spark, str(tmp_path), str(tmp_path))
