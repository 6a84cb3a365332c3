"""Datasets for the six charts, independent of the plotting tool."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions import labels
from availcast.functions.arithmetic import percent, scale_units
from availcast.jobs import forecast
from availcast.jobs.prepare import read_inputs
from availcast.operators import booking, elasticity, traffic
from availcast.operators.rollups import LogRollups
from availcast.operators.sampling import sample_rows
from availcast.operators.sell_through import sell_through_trend
from availcast.policy import CELL_KEYS, STANDARD_ASSUMPTIONS, Assumptions
from availcast.session import materialize, resolve_output_dir, run_concurrently
from availcast.sources.datasets import Dataset, write_datasets
from availcast.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, columns

TREND = Dataset(
    "charts/sell_through_trend",
    columns(
        week_start=DATE,
        week_label=TEXT,
        sell_through_pct=DOUBLE,
        period_mean_pct=DOUBLE,
        target_pct=DOUBLE,
    ),
)
SCATTER = Dataset(
    "charts/price_scatter",
    columns(log_id=LONG, device_type=TEXT, cpm=DOUBLE, sell_through_pct=DOUBLE),
)
SCATTER_LINE = Dataset(
    "charts/price_scatter_line",
    columns(point_no=INT, cpm=DOUBLE, fitted_sell_through_pct=DOUBLE, r=DOUBLE),
)
COMMITMENTS = Dataset(
    "charts/forecast_vs_commitments",
    columns(
        week_start=DATE,
        week_label=TEXT,
        committable_millions=DOUBLE,
        committed_millions=DOUBLE,
    ),
)
SCENARIOS = Dataset(
    "charts/deal_scenarios",
    columns(
        scenario_name=TEXT,
        open_auction_lakhs=DOUBLE,
        pmp_lakhs=DOUBLE,
        revenue_uplift_pct=DOUBLE,
        uplift_label=TEXT,
    ),
)
HEATMAP = Dataset(
    "charts/cpm_heatmap",
    columns(
        **forecast.CELL_COLUMNS,
        segment_label=TEXT,
        device_label=TEXT,
        avg_cpm=DOUBLE,
        price_label=TEXT,
    ),
)
IVT_BY_UNIT = Dataset(
    "charts/ivt_by_unit",
    columns(ad_unit=TEXT, valid_rows=LONG, flagged_rows=LONG, ivt_rate_pct=DOUBLE),
)
IVT_SHARE = Dataset(
    "charts/ivt_share", columns(traffic_class=TEXT, row_count=LONG, share_pct=DOUBLE)
)
OUTPUTS = (
    TREND,
    SCATTER,
    SCATTER_LINE,
    COMMITMENTS,
    SCENARIOS,
    HEATMAP,
    IVT_BY_UNIT,
    IVT_SHARE,
)


def sample_prices(flagged_log: DataFrame) -> DataFrame:
    """Sample valid log rows for the price scatter plot."""
    points = elasticity.price_points(traffic.valid_traffic(flagged_log)).select(
        *SCATTER.schema.names
    )
    return materialize(sample_rows(points))


def write_charts(sample: DataFrame, ivt_rates: DataFrame, output_dir: str) -> None:
    """Overwrite all chart datasets using a price sample, ad unit IVT rates and forecast outputs."""
    spark = sample.sparkSession
    history, segments, plan, scenarios = (
        dataset.read(spark, output_dir)
        for dataset in (
            forecast.HISTORY,
            forecast.SEGMENTS,
            forecast.PLAN,
            forecast.SCENARIOS,
        )
    )
    week_label = labels.date_label("week_start")
    outputs = {
        TREND: sell_through_trend(history).withColumn("week_label", week_label),
        SCATTER: sample,
        SCATTER_LINE: elasticity.trend_line(
            elasticity.price_elasticity(sample), by=["r"]
        ),
        COMMITMENTS: booking.forecast_summary(plan).withColumn(
            "week_label", week_label
        ),
        SCENARIOS: _build_scenario_bars(scenarios),
        HEATMAP: _build_price_grid(segments),
        IVT_BY_UNIT: ivt_rates,
        IVT_SHARE: traffic.ivt_share(ivt_rates),
    }
    write_datasets(spark, outputs, output_dir)


def chart_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Run the forecast and chart jobs; return each chart's row count and headline metric."""
    output_dir = resolve_output_dir(spark, output_dir)
    flagged_log, deals = read_inputs(spark, input_dir, assumptions)
    log_rollups, sample = run_concurrently(
        spark,
        lambda: LogRollups(flagged_log, with_units=True),
        lambda: sample_prices(flagged_log),
    )
    forecast.write_forecast(log_rollups, deals, output_dir, assumptions)
    write_charts(sample, log_rollups.ivt_rates(), output_dir)

    flagged_rows = F.sum("flagged_rows")
    headline_metrics = {
        TREND: F.avg("sell_through_pct"),
        SCATTER: F.lit(None),
        COMMITMENTS: F.lit(None),
        SCENARIOS: F.lit(None),
        HEATMAP: F.max("avg_cpm"),
        IVT_BY_UNIT: percent(flagged_rows, flagged_rows + F.sum("valid_rows")),
    }
    summaries = (
        dataset.read(spark, output_dir).agg(
            F.lit(dataset.name).alias("dataset"),
            F.count("*").alias("row_count"),
            metric.cast("double").alias("headline"),
        )
        for dataset, metric in headline_metrics.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _build_scenario_bars(scenarios: DataFrame) -> DataFrame:
    return scenarios.select(
        labels.scenario_name("scenario").alias("scenario_name"),
        scale_units("open_auction_revenue_inr", "lakhs").alias("open_auction_lakhs"),
        scale_units("pmp_revenue_inr", "lakhs").alias("pmp_lakhs"),
        "revenue_uplift_pct",
        labels.format_measure("revenue_uplift_pct", "signed_percent").alias(
            "uplift_label"
        ),
    )


def _build_price_grid(segments: DataFrame) -> DataFrame:
    """Return priced heatmap cells in long format, so no fixed device list is needed."""
    return segments.dropna(subset=[*CELL_KEYS, "unrounded_cpm"]).select(
        *CELL_KEYS,
        labels.display_name("user_segment").alias("segment_label"),
        labels.capitalise("device_type").alias("device_label"),
        F.col("unrounded_cpm").alias("avg_cpm"),
        labels.format_measure("unrounded_cpm", "rupees").alias("price_label"),
    )
