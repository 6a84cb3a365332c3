"""Per-audience forecast jobs.

Each deal targets one audience, so an audience can be overbooked even when the network total looks
safe. These jobs fit each series independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from availcast.jobs.forecast import CELL_COLUMNS, HISTORY_COLUMNS, PLAN_COLUMNS
from availcast.jobs.prepare import read_inputs
from availcast.models import holt_winters
from availcast.models.series import weekly_series
from availcast.operators import booking
from availcast.operators.traffic import valid_traffic
from availcast.plans.common import history, load_supply_series
from availcast.policy import (
    CELL_KEYS,
    HORIZON_WEEKS,
    SERIES_KEYS,
    STANDARD_ASSUMPTIONS,
    Assumptions,
)
from availcast.session import materialize, resolve_output_dir
from availcast.sources.datasets import Dataset, write_datasets
from availcast.sources.schemas import DATE, DOUBLE, INT, TEXT, columns

CELL_HISTORY = Dataset(
    "cells/weekly_history", columns(**CELL_COLUMNS, **HISTORY_COLUMNS)
)
CELL_PLAN = Dataset(
    "cells/forecast_results", columns(**CELL_COLUMNS, **PLAN_COLUMNS), "parquet"
)
SHORT_CELLS = Dataset("cells/too_short", columns(**CELL_COLUMNS, n_obs=INT))
MODELS = Dataset(
    "models/holt_winters",
    columns(
        ad_unit=TEXT,
        **CELL_COLUMNS,
        last_week=DATE,
        n_obs=INT,
        fit_status=TEXT,
        alpha=DOUBLE,
        beta=DOUBLE,
        gamma=DOUBLE,
        start_level=DOUBLE,
        start_trend=DOUBLE,
        start_seasons=ArrayType(DOUBLE),
        level=DOUBLE,
        trend=DOUBLE,
        seasons=ArrayType(DOUBLE),
        sse=DOUBLE,
    ),
    "parquet",
)


def weekly_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every audience's unrounded weekly supply, sales, revenue, price and sell-through."""
    return CELL_HISTORY.store(
        history(spark, input_dir, CELL_KEYS), resolve_output_dir(spark, output_dir)
    )


def presales_forecast_by_cell(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Write each audience's inventory plan against its deals, and list series too short to fit."""
    output_dir = resolve_output_dir(spark, output_dir)
    flagged_log, deals = read_inputs(spark, input_dir, assumptions)
    series = materialize(
        weekly_series(valid_traffic(flagged_log), CELL_KEYS, "impressions_available")
    )
    forecast = holt_winters.forecast_series(
        series,
        CELL_KEYS,
        assumptions.smoothing,
        assumptions.horizon_weeks,
        assumptions.campaign,
    )
    plan = booking.inventory_plan(
        forecast, deals, CELL_KEYS, assumptions.uplift, assumptions.buffer
    )
    outputs = {
        CELL_PLAN: booking.truncate_plan(plan, CELL_KEYS),
        SHORT_CELLS: series.filter(~holt_winters.is_fittable()),
    }
    write_datasets(spark, outputs, output_dir)
    return CELL_PLAN.read(spark, output_dir).drop("event_adjusted", "status")


def holt_winters_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model per ad unit and audience; return parameters and forecasts."""
    models = holt_winters.fit_holt_winters(
        load_supply_series(spark, input_dir, SERIES_KEYS)
    )
    stored_models = MODELS.store(models, resolve_output_dir(spark, output_dir))
    with_forecasts = stored_models.withColumn("forecasts", holt_winters.forecast_path())
    return with_forecasts.drop("last_week", "level", "trend", "seasons")


def forecast_from_stored_models(
    spark: SparkSession, output_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast ``horizon`` weeks from ``holt_winters_fit``'s models, without reading the log."""
    return holt_winters.forecast_inventory(
        MODELS.read(spark, output_dir), SERIES_KEYS, horizon
    )
