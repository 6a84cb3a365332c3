"""Run a streaming query that writes to tables through ``foreachBatch``.

No stream uses a watermark: a log row can arrive seven weeks late and must still be counted. State
therefore holds only weekly aggregates, never per-row keys, and is stored in RocksDB so it can
exceed memory. A restart resumes from the checkpoint and may replay the last batch, so every batch
handler is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from availcast.session import session_defaults
from availcast.sources.schemas import empty_table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    With an ``interval``, such as ``"1 minute"``, the stream polls for new files until stopped.
    Without one, it processes the available files and terminates.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    job_dir: str,
    config: Pace,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call ``batch_handler`` with each micro-batch's new or updated rows and its batch ID.

    ``prepare`` is applied first, in the stream's own session, where config changes do not affect
    other jobs.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = prepare(batch_df)
        # The batch belongs to the stream's own session, where skew join optimization is
        # unavailable. The union rebinds it to the caller's session.
        batch_handler(
            empty_table(spark, batch_df.schema).unionByName(batch_df), batch_id
        )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    with session_defaults(spark, _STATE_SETTINGS):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
