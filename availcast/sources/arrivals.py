"""Detect unprocessed input files for incremental ingestion.

Rows can share timestamps, arrive out of order or be redelivered, so progress is tracked per file.
Each job commits a manifest of the files it has processed together with its output.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from availcast.sources.inputs import InputTable
from availcast.sources.versioned import Progress, VersionedTable

_GLOB_CHARACTER = re.compile(r"([\\*?\[\]{}])")

# Each run's manifest lists only its new files. Compact the manifests once there are this many.
_MAX_LISTINGS = 32


@dataclass(frozen=True)
class IncrementalBatch:
    """Rows to ingest and the progress metadata to commit with them.

    Holds the full table on the initial load, or if a processed file was modified or deleted.
    """

    rows: DataFrame
    is_whole_table: bool
    progress: Progress


def read_incremental_batch(
    source: InputTable, input_dir: str, target: VersionedTable
) -> IncrementalBatch | None:
    """Return the next batch to ingest into ``target``, or ``None`` if it is up to date."""
    spark = target.spark
    source_path = source.path(input_dir)
    batch_df = source.read(spark, input_dir)
    is_whole_table = True
    files_df = (
        spark.read.format("binaryFile")
        .load(source_path)
        .select("path", "length", "modificationTime")
    )
    if manifests := target.progress(source.name):
        manifest_paths = (f"{target.path}/{manifest}" for manifest in manifests)
        processed_df = spark.read.schema(files_df.schema).parquet(*manifest_paths)
        combined_df = files_df.withColumn("side", F.lit(1)).union(
            processed_df.withColumn("side", F.lit(-1))
        )
        changes = (
            combined_df.groupBy(*files_df.columns)
            .agg(F.sum("side").alias("side"))
            .filter("side != 0")
        )
        changes = changes.collect()
        if not changes:
            return None
        is_whole_table = any(change.side < 0 for change in changes)
    batch_files = files_df.collect() if is_whole_table else changes

    # Read only the listed files, so any that arrive in the meantime are left for the next run.
    paths = [_GLOB_CHARACTER.sub(r"\\\1", file.path) for file in batch_files]
    if source.is_folder(spark, input_dir):
        reader = spark.read.schema(source.schema).option("basePath", source_path)
        batch_df = reader.parquet(*paths).select(*source.schema.names)
    if is_whole_table or len(manifests) >= _MAX_LISTINGS:
        manifests = []
    else:
        files_df = files_df.join(processed_df, "path", "left_anti")
    manifest = f"files/{target.version + 1}-{uuid.uuid4().hex}"
    files_df.write.parquet(f"{target.path}/{manifest}")
    return IncrementalBatch(
        batch_df, is_whole_table, {source.name: [*manifests, manifest]}
    )
