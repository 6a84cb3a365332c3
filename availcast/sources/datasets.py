"""CSV and Parquet datasets that are fully replaced on each job run.

Overwriting a directory deletes the old data before the new data exists, so each write creates a
new version in a numbered subdirectory. Once all of a job's datasets are written, a single journal
entry publishes their versions atomically, so readers never see a mix of two runs.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from availcast.session import run_concurrently
from availcast.sources.filesystem import Journal, StoragePath
from availcast.sources.schemas import require_columns

_VERSION_PATTERN = re.compile(r"v[0-9]{6}")

# Output subdirectory that holds each stage's journal of published versions.
PUBLISHED_DIR = "_published"

# RFC 4180 quoting, no whitespace trimming, and microsecond-precision timestamps.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Empty strings are quoted; nulls are not."""
    df.write.options(**_CSV_DIALECT).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema. A mismatched header or malformed record fails the query."""
    # Spark reads "" as null by default. With a null marker that never matches the data, only
    # unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table, rebalancing partitioned data to even out skewed file sizes."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.partitionBy(*partition_by).parquet(path)


def table_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, failing on missing columns or mismatched types."""
    if StoragePath(spark, path).contains("[^_.]*"):
        require_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def list_version_paths(spark: SparkSession, path: str) -> list[str]:
    """Return a dataset's version paths, newest first, including incomplete writes."""
    version_names = filter(
        _VERSION_PATTERN.fullmatch, reversed(StoragePath(spark, path).names())
    )
    return [f"{path}/{name}" for name in version_names]


def published_version_paths(spark: SparkSession, folder: str) -> set[str]:
    """Return the current version path of every published dataset in an output directory."""
    return {
        f"{folder}/{version_path}"
        for stage in StoragePath(spark, f"{folder}/{PUBLISHED_DIR}").names()
        for version_path in _publication_journal(spark, folder, stage).entry.values()
    }


@dataclass(frozen=True)
class Dataset:
    """A job output stored at a fixed path in the output directory for downstream jobs to read."""

    place: str
    schema: StructType
    format: Literal["csv", "parquet"] = "csv"
    partition_by: tuple[str, ...] = ()

    @property
    def stage(self) -> str:
        return self.place.partition("/")[0]

    @property
    def name(self) -> str:
        return self.place.rpartition("/")[2]

    def write(self, df: DataFrame, folder: str) -> None:
        """Replace the dataset with the declared columns of ``df``."""
        write_datasets(df.sparkSession, {self: df}, folder)

    def write_edition(self, df: DataFrame, folder: str) -> str:
        """Write the next version without publishing it. Return its path relative to ``folder``."""
        require_columns(df.schema, self.schema, self.place)
        existing_paths = list_version_paths(df.sparkSession, f"{folder}/{self.place}")
        next_version = (
            int(existing_paths[0].rpartition("/v")[2]) + 1 if existing_paths else 1
        )
        df = df.select(*self.schema.names)
        version_path = f"{self.place}/v{next_version:06d}"
        if self.format == "csv":
            write_csv(df, f"{folder}/{version_path}")
        else:
            write_parquet(df, f"{folder}/{version_path}", self.partition_by)
        return version_path

    def exists(self, spark: SparkSession, folder: str) -> bool:
        return self._current_edition(spark, folder) is not None

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the latest published version."""
        path = self._current_edition(spark, folder)
        if path is None:
            raise FileNotFoundError(
                f"Dataset {self.place} is missing or unfinished in {folder}"
            )
        scan = csv_scan if self.format == "csv" else table_scan
        return scan(spark, path, self.schema)

    def store(self, df: DataFrame, folder: str) -> DataFrame:
        """Write the dataset and read it back."""
        self.write(df, folder)
        return self.read(df.sparkSession, folder)

    def _current_edition(self, spark: SparkSession, folder: str) -> str | None:
        version_path = _publication_journal(spark, folder, self.stage).entry.get(
            self.place
        )
        path = f"{folder}/{version_path}"
        return path if version_path and StoragePath(spark, path).exists() else None


def write_datasets(
    spark: SparkSession, contents: Mapping[Dataset, DataFrame], folder: str
) -> None:
    """Write datasets from a single stage concurrently, then publish them atomically."""
    (stage,) = {dataset.stage for dataset in contents}
    write_actions = (
        partial(dataset.write_edition, df, folder) for dataset, df in contents.items()
    )
    new_versions = zip(
        (dataset.place for dataset in contents), run_concurrently(spark, *write_actions)
    )
    journal = _publication_journal(spark, folder, stage)
    journal.add(journal.entry | dict(new_versions))


def _publication_journal(spark: SparkSession, folder: str, stage: str) -> Journal:
    return Journal(spark, f"{folder}/{PUBLISHED_DIR}/{stage}")
