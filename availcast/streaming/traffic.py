"""Streaming jobs on the log and ad requests: ingestion, sell-through, forecasts and IVT alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions import measures
from availcast.functions.arithmetic import percent
from availcast.functions.dates import utc_date, week_of
from availcast.models.holt_winters import forecast_series
from availcast.models.series import weekly_series
from availcast.operators.requests import flag_visitor_hours, select_served_requests
from availcast.operators.rollups import weekly_supply
from availcast.operators.skew import join_lookup
from availcast.operators.traffic import flag_ivt, valid_traffic
from availcast.policy import STANDARD_SMOOTHING
from availcast.session import materialize_as_table, resolve_output_dir, run_concurrently
from availcast.sources.inputs import LOG, LOG_GRAIN, REQUESTS
from availcast.sources.schemas import DATE, DOUBLE, TEXT, columns
from availcast.sources.versioned import VersionedTable
from availcast.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_UNIT = ("ad_unit",)
_UNIT_WEEK = ("ad_unit", "week_start")
_VISITOR_HOUR = ("visitor_id", "hour_start")

# Maps each destination table to the is_ivt_flag value routed to it.
_DESTINATIONS = {"valid": 0, "invalid": 1}


def stream_log_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag and deduplicate log rows, append them to a valid or invalid table, and return the union.

    A row can be redelivered at any time, so streaming state would have to retain every log ID
    indefinitely. A duplicate has the same week and IVT flag as the original, so checking one
    partition of one table is enough to tell whether a row is new.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/log_ingest"
    flagged_df = flag_ivt(LOG.stream(spark, input_dir, pace.files_per_batch))
    tables = {
        name: VersionedTable(
            spark, f"{job_dir}/{name}", flagged_df.schema, "week_start"
        )
        for name in _DESTINATIONS
    }

    def stage_batch(batch_df: DataFrame) -> DataFrame:
        # Partition by flag so each table reads only its own rows. Spark sorts each task's rows for
        # a partitioned write unless it is allowed more concurrent writers than there are flags.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", len(tables) + 1
        )
        return materialize_as_table(batch_df.distinct(), split_by=["is_ivt_flag"])

    def append_to_table(name: str, batch_df: DataFrame) -> None:
        routed_df = batch_df.filter(F.col("is_ivt_flag") == _DESTINATIONS[name])
        tables[name].append_new(routed_df, ["log_id"])

    def route_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            spark, *(partial(append_to_table, name, batch_df) for name in tables)
        )

    run_stream(flagged_df, route_batch, job_dir, pace, prepare=stage_batch)
    valid_df, invalid_df = (
        table.read().withColumn("destination", F.lit(name))
        for name, table in tables.items()
    )
    return valid_df.unionByName(invalid_df).select(
        "log_id",
        *LOG_GRAIN,
        "impressions_available",
        "impressions_served",
        "revenue_inr",
        "is_ivt_flag",
        "destination",
    )


def stream_weekly_sell_through(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each ad unit's weekly sell-through rate, average CPM and sell-through band."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/weekly_sell_through"
    total_available = measures.total_available()
    total_served = measures.total_served()
    weekly_df = (
        valid_traffic(LOG.stream(spark, input_dir, pace.files_per_batch))
        .groupBy(*_UNIT_WEEK)
        .agg(
            total_available.alias("total_available"),
            total_served.alias("total_served"),
            percent(total_served, total_available).alias("sell_through_pct"),
            measures.mean("cpm_inr").alias("avg_cpm_inr"),
            measures.sell_through_band(total_served, total_available).alias("band"),
        )
    )
    table = VersionedTable(spark, f"{job_dir}/weeks", weekly_df.schema, "week_start")
    run_stream(
        weekly_df, lambda batch_df, _: table.upsert(batch_df, _UNIT_WEEK), job_dir, pace
    )
    return table.read()


def stream_forecast_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each ad unit's six-week forecast, revising it for late-arriving data.

    A late row changes every subsequent smoothing state of its series, and a new week extends all
    series. The stream therefore stores weekly aggregates, and each batch reruns smoothing on them
    without rescanning the log.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/forecast_update"
    weekly_df = weekly_supply(
        valid_traffic(LOG.stream(spark, input_dir, pace.files_per_batch)), _UNIT
    )
    supply_table = VersionedTable(
        spark, f"{job_dir}/supply", weekly_df.schema, "week_start"
    )
    forecast_table = VersionedTable(
        spark,
        f"{job_dir}/forecasts",
        columns(ad_unit=TEXT, week_start=DATE, raw_forecast=DOUBLE),
        "week_start",
    )

    def refresh_forecasts(batch_df: DataFrame, _: int) -> None:
        supply_table.upsert(batch_df, _UNIT_WEEK)
        series_df = weekly_series(supply_table.read(), _UNIT)
        forecast_table.replace(forecast_series(series_df, _UNIT, STANDARD_SMOOTHING))

    run_stream(weekly_df, refresh_forecasts, job_dir, pace)
    return forecast_table.read()


def stream_ivt_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for visitor-hours that exceed the impression velocity or CTR threshold.

    Late requests can bring CTR back under the threshold, which retracts the alert. No hourly window
    is ever final, so streaming state would grow without bound. Instead, served requests are stored
    by day, and each batch recomputes only the affected visitor-hours.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/ivt_alerts"
    served_df = select_served_requests(
        REQUESTS.stream(spark, input_dir, pace.files_per_batch)
    )
    request_date = utc_date("hour_start")
    served_table = VersionedTable(
        spark, f"{job_dir}/shown_ads", served_df.schema, request_date
    )
    alert_schema = flag_visitor_hours(served_df).schema
    alert_table = VersionedTable(
        spark, f"{job_dir}/alerts", alert_schema, week_of(request_date)
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_as_table(batch_df)
        stored_df = served_table.read(
            served_table.partitions_of(batch_df) if served_table.version else ()
        )
        affected_keys_df = batch_df.select(*_VISITOR_HOUR).distinct()
        history_df = join_lookup(
            stored_df, affected_keys_df, _VISITOR_HOUR, "left_semi"
        )
        hourly_df = flag_visitor_hours(history_df.unionByName(batch_df))
        alert_table.upsert(
            hourly_df, _VISITOR_HOUR, keep=F.col("high_velocity") | F.col("high_ctr")
        )
        if served_table.progress("batch") != batch_id:
            served_table.append(batch_df, {"batch": batch_id})

    run_stream(served_df, update_alerts, job_dir, pace)
    return alert_table.read()
