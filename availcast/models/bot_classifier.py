"""Bot traffic scoring for log rows, including traffic below the IVT rule thresholds.

A logistic regression is trained on audit labels, with features for elevated click rate and velocity
and the placement's IVT rate. Suspicious rows are audited more often, and this selection bias means
the scores rank rows well but overestimate the probability.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.models.linear import feature_array, linear_score, build_training_set
from availcast.operators.skew import join_lookup
from availcast.operators.traffic import flag_ivt, ivt_rate, ivt_rules
from availcast.session import materialize, materialize_as_table

_SIGNALS = ("ctr_simulated", "imp_velocity_per_hr", "revenue_inr", "impressions_served")

# Knots of the piecewise log-linear click rate and velocity features.
_KNOTS = {
    "ctr_simulated": (0.002, 0.02, 0.05, 0.15),
    "imp_velocity_per_hr": (10.0, 120.0, 240.0, 400.0),
}
_RIDGE = 0.005


def score_bots(log: DataFrame, audits: DataFrame, test_start: date) -> DataFrame:
    """Return a ``bot_score`` in [0, 1] per log id, trained on audited weeks before ``test_start``.

    ``split`` is ``train``, ``test`` or ``unlabelled``. If the training set does not contain both
    classes, the score falls back to the rule-based IVT flag.
    """
    # Deduplicate on log_id alone so that joining the labels needs no second shuffle.
    deduplicated = log.select(
        "log_id", "week_start", "ad_unit", *_SIGNALS
    ).dropDuplicates(["log_id"])
    labels = audits.select("log_id", "is_bot")
    flagged_log = materialize_as_table(
        flag_ivt(deduplicated).join(labels, "log_id", "left")
    )
    split = (
        F.when(F.col("is_bot").isNull(), "unlabelled")
        .when(F.col("week_start") < test_start, "train")
        .otherwise("test")
    )
    dataset = join_lookup(
        flagged_log, materialize(ivt_rate(flagged_log)), ["ad_unit"]
    ).withColumns({"split": split, "features": _build_features()})
    training = materialize(
        build_training_set(dataset.filter(F.col("split") == "train"), "is_bot")
    )
    return dataset.select(
        "log_id",
        "split",
        F.col("is_ivt_flag").alias("rule_flag"),
        _fit_score_expression(training).alias("bot_score"),
    )


def _build_features() -> Column:
    features = [*ivt_rules().values(), F.log1p("ivt_rate_pct")]
    for signal, knots in _KNOTS.items():
        features.append(F.col(signal).isNull())
        features += [
            F.log(F.greatest(F.col(signal) / knot, F.lit(1.0))) for knot in knots
        ]
    return feature_array(features)


def _fit_score_expression(training: DataFrame) -> Column:
    if training.select("label").distinct().count() < 2:
        return F.col("is_ivt_flag").cast("double")
    model = LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(training)
    return 1 / (1 + F.exp(-linear_score(model)))
