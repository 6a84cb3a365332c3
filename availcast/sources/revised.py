"""A merge-on-read table whose write cost scales with the size of the change.

Correcting even a few percent of rows touches every partition, so in-place updates would rewrite the
whole table. Revisions are appended separately instead and merged on read with a single anti-join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from availcast.operators.changes import get_latest_versions, pending_changes
from availcast.session import materialize_as_table
from availcast.sources.versioned import Progress, VersionedTable


class ChangeTrackedTable:
    """A table of records with a unique ``key`` and the ``CHANGE_TRACKING_SCHEMA`` columns.

    Every operation is idempotent and safe to retry after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        partition: Column | str,
    ) -> None:
        self.key = key
        self.base = VersionedTable(spark, f"{path}/base", schema, partition)
        self.revisions = VersionedTable(
            spark, f"{path}/revisions", schema, F.lit("all"), condense=self._newest
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest record per key, including tombstones, limited to ``keys_df`` if set."""
        base_df, revisions_df = self.base.read(), self.revisions.read()
        if keys_df is not None:
            base_df, revisions_df = (
                df.join(keys_df, self.key, "left_semi")
                for df in (base_df, revisions_df)
            )
        return base_df.join(revisions_df, self.key, "left_anti").unionByName(
            self._newest(revisions_df)
        )

    def add_originals(self, originals_df: DataFrame, progress: Progress) -> None:
        """Insert deduplicated originals with new keys. Late arrivals never overwrite revisions."""
        originals_df = originals_df.select(*self.base.schema.names)
        if self.base.version:
            existing_df = materialize_as_table(self.read(originals_df.select(self.key)))
            early_revisions_df = existing_df.filter(~F.col("was_original"))
            self.revisions.append(
                early_revisions_df.withColumn("was_original", F.lit(True))
            )
            originals_df = materialize_as_table(
                originals_df.join(existing_df, self.key, "left_anti")
            )
        self.base.append_distinct(originals_df, self.key, progress)

    def pending(self, changes_df: DataFrame) -> DataFrame:
        """Return the unapplied changes, each with the record it replaces."""
        latest_df = materialize_as_table(
            get_latest_versions(changes_df, self.key, "changed_at", "change_id")
        )
        return pending_changes(
            self.read(latest_df.select(self.key)), latest_df, self.key
        )

    def apply(self, pending_df: DataFrame) -> None:
        self.revisions.append(pending_df)

    def compact(self) -> None:
        """Rewrite the base table with the revisions merged in, so reads become a plain scan."""
        if not self.revisions.read().isEmpty():
            self.base.replace(self.read())
            self.revisions.replace(self.revisions.read(()))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_versions(
            versions_df, self.key, "changed_at", "change_id", "was_original"
        )
