"""Queries backed by trained models. Those that include actuals report holdout results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions.dates import add_weeks
from availcast.models import cold_start, reconciliation
from availcast.models.anomalies import anomaly_scores
from availcast.models.bot_classifier import score_bots
from availcast.models.floor_prices import optimal_floor_prices
from availcast.models.holt_winters import is_fittable
from availcast.models.safe_supply import safe_supply
from availcast.models.sell_through_model import predict_sell_through
from availcast.models.series import split_holdout
from availcast.operators.planning import planned_weekly_supply
from availcast.plans.common import (
    load_capacity_split,
    load_flagged_log,
    load_supply_series,
    load_valid_log,
)
from availcast.policy import CAMPAIGN_START, CELL_KEYS, HORIZON_WEEKS, SERIES_KEYS
from availcast.session import materialize
from availcast.sources.inputs import AD_UNITS, AUDITS, CALENDAR, LOG, REQUESTS


def learned_safety_buffer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate committable supply per audience at 90% confidence, with six-week holdout actuals."""
    lower_bounds = safe_supply(
        _load_training_series(spark, input_dir), [*CELL_KEYS, "held_out"]
    )
    actual = F.element_at("held_out", F.col("step")).alias("actual")
    return lower_bounds.select(*CELL_KEYS, "week_start", actual, "safe_supply")


def forecast_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return reconciled cell, segment and network forecasts with six-week holdout actuals."""
    cell_series = materialize(_load_training_series(spark, input_dir))
    actuals = cell_series.select(
        "*", F.posexplode("held_out").alias("ahead", "actual")
    ).select(
        *CELL_KEYS,
        add_weeks("last_week", F.col("ahead") + 1).alias("week_start"),
        "actual"
    )
    forecasts = reconciliation.reconciled_cell_forecasts(cell_series)
    actuals_and_forecasts = actuals.unionByName(forecasts, allowMissingColumns=True)
    return reconciliation.hierarchy_totals(actuals_and_forecasts, "actual", "forecast")


def cold_start_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast six weeks of supply per ad unit and audience with under eight weeks of history."""
    return cold_start.cold_start_forecast(
        load_supply_series(spark, input_dir, SERIES_KEYS),
        planned_weekly_supply(load_capacity_split(spark, input_dir)),
        AD_UNITS.read(spark, input_dir),
    )


def ivt_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every log row with a bot classifier trained on audits of the pre-campaign weeks."""
    return score_bots(
        LOG.read(spark, input_dir), AUDITS.read(spark, input_dir), CAMPAIGN_START
    )


def sell_through_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on pre-campaign weeks and return predicted and actual campaign sell-through."""
    return predict_sell_through(
        load_valid_log(spark, input_dir),
        AD_UNITS.read(spark, input_dir),
        CALENDAR.read(spark, input_dir),
        CAMPAIGN_START,
    )


def traffic_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score anomalies in supply, CPM, click-through rate and velocity per ad unit and week."""
    return anomaly_scores(
        load_flagged_log(spark, input_dir),
        AD_UNITS.read(spark, input_dir),
        CALENDAR.read(spark, input_dir),
    )


def floor_price_optimiser(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate revenue-maximising weekday and weekend floor prices per ad unit and audience."""
    return optimal_floor_prices(
        load_valid_log(spark, input_dir),
        REQUESTS.read(spark, input_dir),
        AD_UNITS.read(spark, input_dir),
    )


def _load_training_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load audience series, hold out the last six weeks and keep those still long enough to fit."""
    return split_holdout(
        load_supply_series(spark, input_dir, CELL_KEYS), HORIZON_WEEKS
    ).filter(is_fittable())
