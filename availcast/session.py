"""Spark session setup and checkpointing of intermediate results."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Model fitting and formatting are CPU-intensive, so even small inputs should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("availcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure the checkpoint directory if needed and return its path.

    On a cluster, set ``spark.checkpoint.dir`` to a directory shared by all executors. Only local
    sessions fall back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="availcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{ensure_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet to reset its size statistics, for use in iterative jobs.

    A checkpoint inherits its plan's size estimate. Joins multiply these estimates, so after a
    dozen iterations the optimiser would spend hours computing them.

    Partitioning by ``split_by`` enables partition pruning. Those columns come last in the result.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(split_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small jobs do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
