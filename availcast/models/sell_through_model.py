"""A sell-through model trained on the log, in place of manually set delivery factors.

A network-wide regression predicts the rate from the planned fill rate, markup over list price,
device, format and calendar. Each placement then gets intercept and markup slope corrections,
shrunk toward zero, so an unseen placement falls back to the network prediction.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import clamp, safe_divide
from availcast.models.linear import feature_array, linear_score, build_training_set
from availcast.operators.planning import is_lull, with_unit_terms
from availcast.operators.skew import join_lookup
from availcast.session import materialize, materialize_as_table

# Training rows are grouped by these columns and by markup buckets of this width.
_FEATURE_COLUMNS = (
    "device_type",
    "ad_format",
    "base_fill_rate",
    "week_factor",
    "is_lull",
)
_MARKUP_STEP = 0.1

# Ridge penalties for the network regression and for each placement's intercept and markup slope.
_RIDGE_PENALTY = 1e-4
_INTERCEPT_PENALTY = 5.0
_SLOPE_PENALTY = 0.2

# Fallback rate when there is no training data and no planned fill rate.
_DEFAULT_RATE = 0.5


def predict_sell_through(
    valid_logs: DataFrame, ad_units: DataFrame, calendar: DataFrame, predict_from: date
) -> DataFrame:
    """Train on the weeks before ``predict_from`` and predict each log id's rate from then on."""
    labelled_logs = valid_logs.dropna(subset=["sell_through_rate"]).select(
        "log_id", "week_start", "ad_unit", "device_type", "cpm_inr", "sell_through_rate"
    )
    markup = F.coalesce(F.log(safe_divide("cpm_inr", "base_cpm_inr")), F.lit(0.0))
    features_df = materialize_as_table(
        with_unit_terms(labelled_logs.distinct(), ad_units, calendar)
        .withColumn("is_lull", is_lull())
        .select(
            "log_id",
            "ad_unit",
            *_FEATURE_COLUMNS,
            markup.alias("markup"),
            (F.col("week_start") < predict_from).alias("is_past"),
            F.col("sell_through_rate").alias("actual_rate"),
        )
    ).withColumn("features", _features())
    features_df = features_df.withColumn(
        "network_rate", _fit_network_rate(features_df.filter("is_past"))
    )

    correction = F.coalesce(
        F.col("level") + F.col("slope") * F.col("markup"), F.lit(0.0)
    )
    predicted_rate = clamp(F.col("network_rate") + correction, 0.0, 1.0)
    unit_corrections = _fit_unit_corrections(features_df.filter("is_past"))
    return join_lookup(
        features_df.filter(~F.col("is_past")), unit_corrections, ["ad_unit"]
    ).select("log_id", "actual_rate", predicted_rate.alias("predicted_rate"))


def _features() -> Column:
    return feature_array(
        [
            F.col("base_fill_rate"),
            F.col("base_fill_rate").isNull(),
            F.col("markup"),
            F.col("ad_format") == "video",
            F.col("is_lull"),
            F.log("week_factor"),
            *(F.col("device_type") == device for device in policy.DEVICES),
        ]
    )


def _fit_network_rate(train_df: DataFrame) -> Column:
    """Regress on count-weighted group means, which give a comparable fit from far fewer rows."""
    group_means = materialize(
        train_df.groupBy(
            *_FEATURE_COLUMNS, F.floor(F.col("markup") / _MARKUP_STEP)
        ).agg(
            F.avg("markup").alias("markup"),
            measures.mean("actual_rate").alias("rate"),
            F.count("*").alias("rows"),
        )
    )
    if group_means.isEmpty():
        return F.coalesce(F.col("base_fill_rate").cast("double"), F.lit(_DEFAULT_RATE))
    training_set = build_training_set(
        group_means.withColumn("features", _features()), "rate", "rows"
    )
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="rows"
    )
    return linear_score(regression.fit(training_set))


def _fit_unit_corrections(train_df: DataFrame) -> DataFrame:
    """Fit a per-placement ridge regression of the network model's residuals on the markup."""
    markup = F.col("markup")
    residual = F.col("actual_rate") - F.col("network_rate")
    n = F.count("*") + _INTERCEPT_PENALTY
    sum_x = F.sum(markup)
    sum_xx = F.sum(markup * markup) + _SLOPE_PENALTY
    sum_y = F.sum(residual)
    sum_xy = F.sum(markup * residual)
    determinant = n * sum_xx - sum_x * sum_x
    return train_df.groupBy("ad_unit").agg(
        ((sum_y * sum_xx - sum_x * sum_xy) / determinant).alias("level"),
        ((n * sum_xy - sum_x * sum_y) / determinant).alias("slope"),
    )
