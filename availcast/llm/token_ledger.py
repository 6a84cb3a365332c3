"""Incrementally maintained token totals by source, language and tokenizer."""

import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from availcast.llm.chunk_cache import TOKEN_ID_DTYPE
from availcast.llm.tasks import with_text_results
from availcast.llm.tokenization import Tokenizer
from availcast.session import materialize_as_table
from availcast.sources.filesystem import Journal
from availcast.sources.schemas import LONG, TEXT, columns, empty_table

_GROUP_FIELDS = {"source": TEXT, "lang": TEXT, "tokenizer": TEXT}
_AMOUNT_FIELDS = {"n_docs": LONG, "n_tokens": LONG}
_TOTALS_SCHEMA = columns(**_GROUP_FIELDS, **_AMOUNT_FIELDS)
_ENTRY_SCHEMA = columns(doc_id=LONG, **_GROUP_FIELDS, **_AMOUNT_FIELDS)
_COUNTS_SCHEMA = columns(doc_id=LONG, **_GROUP_FIELDS, n_tokens=LONG)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``tokenizer`` and full-text ``n_tokens``, treating null text as empty."""

    def count_batch_tokens(texts: pa.StringArray) -> list:
        return [
            pc.binary_length(tokenizer.encode(texts)).to_numpy()
            // TOKEN_ID_DTYPE.itemsize
        ]

    docs_with_counts = with_text_results(
        docs, text_col, count_batch_tokens, pa.struct({"n_tokens": pa.int64()})
    )
    return docs_with_counts.withColumn("tokenizer", F.lit(tokenizer.version))


class TokenLedger:
    """A file-backed ledger of signed per-document deltas and their aggregated totals.

    An insert adds one document and its tokens, a delete reverses the recorded amounts, and an
    update combines both. Each batch appends its deltas and adds them to the totals, without
    rewriting texts or earlier entries. A single journal entry atomically commits the deltas, totals
    and batch id, so partial writes are never visible and replays are idempotent. Only one writer
    is supported at a time; a concurrent writer's commit fails.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/commits")

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty (source, language, tokenizer) group."""
        return self._read(self._committed("totals"), _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        ``counts`` (the output of ``count_tokens``) is upserted by ``doc_id`` and tokenizer, and
        may change a document's source or language. ``deleted`` lists ids to delete across all
        tokenizers. Deletes take precedence over upserts and ignore unknown or null ids.

        A null source, language or tokenizer forms its own group, and a null count is treated as 0.
        Rows for the same key are deduplicated, keeping the largest count. Rows with a null id are
        insert-only. An empty batch is recorded without changing totals. Other columns are ignored.
        """
        if batch_id in self._committed("batches"):
            return False
        empty_counts = empty_table(self._spark, _COUNTS_SCHEMA)
        entries_dir = self._write(
            self._signed_entries(
                empty_counts if counts is None else counts,
                empty_counts if deleted is None else deleted,
            )
        )
        deltas = self._read([entries_dir], _ENTRY_SCHEMA).select(*_TOTALS_SCHEMA.names)
        totals_dir = self._write(
            _sum_net_amounts(self.totals().union(deltas), *_GROUP_FIELDS)
        )
        self._journal.add(
            {
                "batches": [*self._committed("batches"), batch_id],
                "entries": [*self._committed("entries"), entries_dir],
                "totals": [totals_dir],
            }
        )
        return True

    def compact(self) -> None:
        """Compact the ledger to one entry per live document so that later batches read less."""
        compacted_dir = self._write(
            _sum_net_amounts(self._entries(), "doc_id", *_GROUP_FIELDS)
        )
        self._journal.add({**self._journal.entry, "entries": [compacted_dir]})

    def _signed_entries(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        typed_cols = (
            F.col(field.name).cast(field.dataType) for field in _COUNTS_SCHEMA
        )
        counts = materialize_as_table(
            counts.select(*typed_cols).fillna({"n_tokens": 0})
        )
        deleted = deleted.select("doc_id").distinct()
        upserts = (
            counts.filter(F.col("doc_id").isNotNull())
            .groupBy("doc_id", "tokenizer")
            .agg(F.max(F.struct("n_tokens", "source", "lang")).alias("chosen"))
            .select("doc_id", "tokenizer", "chosen.*")
            .join(deleted, "doc_id", "left_anti")
        )
        inserts = upserts.unionByName(counts.filter(F.col("doc_id").isNull()))

        existing = self._entries()
        join_condition = (
            existing.doc_id == upserts.doc_id
        ) & existing.tokenizer.eqNullSafe(upserts.tokenizer)
        outdated = existing.join(upserts, join_condition, "left_semi").unionByName(
            existing.join(deleted, "doc_id", "left_semi")
        )
        reversals = outdated.withColumns(
            {name: -F.col(name) for name in _AMOUNT_FIELDS}
        )
        deltas = inserts.withColumn("n_docs", F.lit(1)).unionByName(reversals)
        return _sum_net_amounts(deltas, "doc_id", *_GROUP_FIELDS)

    def _entries(self) -> DataFrame:
        return self._read(self._committed("entries"), _ENTRY_SCHEMA)

    def _committed(self, key: str) -> list[str]:
        return self._journal.entry.get(key, [])

    def _read(self, data_dirs: list[str], schema: StructType) -> DataFrame:
        if not data_dirs:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{d}" for d in data_dirs)
        )

    def _write(self, df: DataFrame) -> str:
        data_dir = f"data/{self._journal.number + 1}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{data_dir}")
        return data_dir


def _sum_net_amounts(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Sum amounts per group and drop groups that net to zero.

    Map-side partial aggregation reduces a hot key to one shuffled row per task.
    """
    sums = entries.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _AMOUNT_FIELDS)
    )
    return sums.filter((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))
