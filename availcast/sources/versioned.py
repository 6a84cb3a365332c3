"""Incrementally updated Parquet tables with atomic, crash-safe commits.

Overwriting a partition that is also being read loses data if the job fails mid-write. Instead,
each change writes the affected partitions to a new directory, then publishes them with one small
journal entry. Files are never deleted: ``retention`` lists those that are no longer needed.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from availcast.functions.arithmetic import as_column
from availcast.operators.skew import distinct_by_range
from availcast.session import materialize
from availcast.sources.filesystem import Journal, StoragePath
from availcast.sources.schemas import empty_table, require_columns

# A source's read offset: a number, a label, or its file listings.
Position = int | str | list[str]
Progress = Mapping[str, Position]

# Tiered compaction: once a partition has this many directories in one tier, they are merged into
# one in the next tier. Directories per partition and rewrites per row both stay logarithmic.
_MERGE_FAN_IN = 8


class VersionedTable:
    """A single-writer table partitioned by a low-cardinality date, number or string, e.g. the week.

    Each change can record ``progress``, such as its micro-batch ID. Progress is committed
    atomically with the data, so a restarted job can tell what it has already applied. During
    compaction, ``condense`` may reduce the appended rows to a smaller, equivalent set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | str,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = F.coalesce(as_column(partition).cast("string"), F.lit("none"))
        self._condense = condense
        self._journal = Journal(spark, f"{path}/journal")

    @property
    def version(self) -> int:
        """The number of commits; 0 if the table has never been written."""
        return self._journal.number

    def progress(self, source: str) -> Position | None:
        """Return the last committed offset for a source."""
        return self._journal.entry.get("progress", {}).get(source)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read committed rows from the given partitions, or from all partitions by default."""
        return self._read_folders(self._folders_of(partitions))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {name for (name,) in df.select(self.partition).distinct().collect()}

    def unknown(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. Each key must map to a single partition.

        Stored keys are first semi-joined to ``df``, so a small batch does not shuffle them.
        """
        if not self._folders():
            return df
        stored_df = self.read(self.partitions_of(df)).select(*key_cols)
        return df.join(
            stored_df.join(df, list(key_cols), "left_semi"), list(key_cols), "left_anti"
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows. Nothing is committed if there are no rows and no progress to record."""
        self._commit_appended(self._write(df), progress)

    def append_distinct(
        self, df: DataFrame, key: str, progress: Progress | None = None
    ) -> None:
        """Drop exact duplicates in ``df`` and append. Each task gets a bounded range of ``key``."""
        deduplicated_df = distinct_by_range(self._with_part(df), ["part", key])
        self._commit_appended(self._write_parts(deduplicated_df), progress)

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        self.append(self.unknown(df, key_cols))

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        self._commit(self._write(df), self._folders_of(None), progress)

    def replace_partitions(
        self,
        df: DataFrame,
        to_clear: Collection[str] = (),
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, clear ``to_clear``, and keep the rest."""
        new_dirs = self._write(df)
        self._commit(new_dirs, self._folders_of({*new_dirs, *to_clear}), progress)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(stored_df, df)``."""
        df = materialize(df.select(*self.schema.names))
        if (partitions := self.partitions_of(df)) or progress:
            self.replace_partitions(
                merge_fn(self.read(partitions), df), partitions, progress
            )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], keep: Column | None = None
    ) -> None:
        """Update or insert rows by a non-null key that also determines their partition.

        A row that does not satisfy ``keep`` deletes the stored row with its key and is not inserted.
        """

        def apply_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unchanged_df = stored_df.join(updates_df, list(key_cols), "left_anti")
            return unchanged_df.unionByName(
                updates_df if keep is None else updates_df.filter(keep)
            )

        self.merge(df, apply_updates)

    def _folders(self) -> dict[str, list[str]]:
        return self._journal.entry.get("partitions", {})

    def _folders_of(self, partitions: Collection[str] | None) -> list[str]:
        return [
            data_dir
            for name, dirs in self._folders().items()
            if partitions is None or name in partitions
            for data_dir in dirs
        ]

    def _read_folders(self, dirs: Sequence[str]) -> DataFrame:
        if not dirs:
            return empty_table(self.spark, self.schema)
        paths = (f"{self.path}/{data_dir}" for data_dir in dirs)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit_appended(
        self, new_dirs: Mapping[str, str], progress: Progress | None
    ) -> None:
        if new_dirs or progress:
            self._commit(new_dirs, (), progress)
            self._merge_appended()

    def _merge_appended(self) -> None:
        for tier in count():
            tier_dirs = (
                [d for d in dirs if f"-tier{tier}/" in d]
                for dirs in self._folders().values()
            )
            dirs_to_compact = [
                d for dirs in tier_dirs if len(dirs) >= _MERGE_FAN_IN for d in dirs
            ]
            if not dirs_to_compact:
                return
            compacted_df = self._condense(self._read_folders(dirs_to_compact))
            self._commit(self._write(compacted_df, tier + 1), dirs_to_compact, None)

    def _with_part(self, df: DataFrame) -> DataFrame:
        require_columns(df.schema, self.schema, self.path)
        return df.select(*self.schema.names, self.partition.alias("part"))

    def _write(self, df: DataFrame, tier: int = 0) -> dict[str, str]:
        return self._write_parts(self._with_part(df).hint("rebalance", "part"), tier)

    def _write_parts(self, partitioned_df: DataFrame, tier: int = 0) -> dict[str, str]:
        data_dir = f"data/{self.version + 1}-{uuid.uuid4().hex}-tier{tier}"
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{data_dir}")
        return {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in StoragePath(self.spark, f"{self.path}/{data_dir}").names()
            if name.startswith("part=")
        }

    def _commit(
        self,
        new_dirs: Mapping[str, str],
        removed_dirs: Iterable[str],
        progress: Progress | None,
    ) -> None:
        removed_dirs = set(removed_dirs)
        retained_dirs = {
            name: [d for d in dirs if d not in removed_dirs]
            for name, dirs in self._folders().items()
        }
        partition_dirs = {name: dirs for name, dirs in retained_dirs.items() if dirs}
        for name, data_dir in new_dirs.items():
            partition_dirs[name] = [*partition_dirs.get(name, ()), data_dir]
        offsets = {**self._journal.entry.get("progress", {}), **(progress or {})}
        self._journal.add({"partitions": partition_dirs, "progress": offsets})
