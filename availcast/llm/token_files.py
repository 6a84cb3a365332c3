"""Read and write a corpus as binary shards of token ids.

The output directory contains ``shards`` (see ``token_shards`` for the format) and ``index``, a
Parquet table of each shard's file name, header and ``first_token``. The index is written last, so
an export without a committed index is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from availcast.llm.chunk_cache import TOKEN_ID_DTYPE
from availcast.llm.tasks import (
    make_batch_udf,
    slice_texts,
    clean_text,
    with_struct_fields,
)
from availcast.llm.token_shards import (
    HEADER_BYTES,
    ShardHeader,
    TokenShard,
    build_shard,
    read_header,
)
from availcast.llm.tokenization import Tokenizer
from availcast.llm.words import as_bytes
from availcast.operators.skew import join_lookup, running_totals

_HEADER_SCHEMA = pa.struct(dict.fromkeys(ShardHeader._fields, pa.int64()))
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int64(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    shard_tokens: int = 4_000_000,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise full documents and write shards to a new directory, in ascending integer key order.

    A shard is closed after the document that brings it to at least ``shard_tokens``, so documents
    are never split. Null or empty texts encode to just the tokenizer's end id. Every row is
    written: null keys sort first, and ties are broken by text hash. Empty input produces an empty
    index. Other columns are ignored.
    """
    sort_keys = ("key", F.xxhash64("text"))
    shards = (
        docs.select(
            F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", clean_text("text"))
        .mapInArrow(partial(_build_shards, tokenizer, shard_tokens), "content binary")
    )
    # The text writer copies each value's bytes and appends a newline. Using it puts the files
    # under Spark's commit protocol, which discards failed task attempts on any file system.
    shard_strings = shards.select(F.col("content").cast("string"))
    shard_strings.write.options(maxRecordsPerFile=1, compression="none").text(
        f"{path}/shards"
    )
    _build_shard_index(docs.sparkSession, path).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``shard``, ``offset``, ``n_tokens`` and ``token_ids``."""
    contents = _load_shard_files(spark, path).select("content")
    return contents.mapInArrow(_read_shards, from_arrow_schema(_DOCUMENT_SCHEMA))


def with_corpus_start(stored_docs: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the corpus-wide token offset, to rows with a shard and an offset within it.

    This performs a join, so drop ``token_ids`` first unless they are needed.
    """
    index = stored_docs.sparkSession.read.parquet(f"{path}/index").select(
        "shard", "first_token"
    )
    joined = join_lookup(stored_docs, index, ["shard"])
    return joined.withColumn("start", F.col("first_token") + F.col("offset")).drop(
        "first_token"
    )


def _load_shard_files(spark: SparkSession, path: str) -> DataFrame:
    # Skip the zero-byte file that Spark creates when writing an empty DataFrame.
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/shards")
        .where(F.col("length") > 0)
    )


def _build_shard_index(spark: SparkSession, path: str) -> DataFrame:
    def parse_headers(buffers: pa.BinaryArray) -> Iterator[pa.StructArray]:
        yield pa.array(
            [tuple(read_header(buffer)) for buffer in as_bytes(buffers)], _HEADER_SCHEMA
        )

    raw_headers = _load_shard_files(spark, path).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.substring("content", 1, HEADER_BYTES).alias("head"),
    )
    # Shuffle the headers so that range partition sampling below does not rescan the files.
    raw_headers = raw_headers.repartition("file_name")
    headers = with_struct_fields(
        raw_headers,
        make_batch_udf(parse_headers, _HEADER_SCHEMA)("head"),
        _HEADER_SCHEMA.names,
    )
    cumulative = running_totals(
        headers.drop("head"), [], ["shard"], first_token=F.col("n_tokens")
    )
    return cumulative.withColumn(
        "first_token", F.col("first_token") - F.col("n_tokens")
    )


def _build_shards(
    tokenizer: Tokenizer, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard_id = TaskContext.get().partitionId() << 32
    groups = _group_into_shards(
        _tokenise_batches(tokenizer, batches), shard_tokens * TOKEN_ID_DTYPE.itemsize
    )
    for shard_id, documents in enumerate(groups, first_shard_id):
        content = build_shard(shard_id, *zip(*documents))
        yield pa.record_batch({"content": pa.array([content], pa.binary())})


def _tokenise_batches(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        encoded = (
            as_bytes(tokenizer.encode(texts)) for texts in slice_texts(batch["text"])
        )
        yield from zip(
            batch["key"].to_pylist(), (ids for chunk in encoded for ids in chunk)
        )


def _group_into_shards(
    documents: Iterator[tuple], shard_bytes: int
) -> Iterator[list[tuple]]:
    buffered_docs, buffered_bytes = [], 0
    for key, ids in documents:
        buffered_docs.append((key, ids))
        buffered_bytes += len(ids)
        if buffered_bytes >= shard_bytes:
            yield buffered_docs
            buffered_docs, buffered_bytes = [], 0
    if buffered_docs:
        yield buffered_docs


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            shard = TokenShard(content.as_buffer())
            doc_indices = range(len(shard))
            documents = [shard[index] for index in doc_indices]
            columns = [
                [shard.key(index) for index in doc_indices],
                [shard.header.shard] * len(shard),
                [shard.boundaries[index] for index in doc_indices],
                [len(ids) for ids in documents],
                [ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in documents],
            ]
            yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
