"""Detection of weekly placement anomalies not explained by the IVT rules or the event calendar.

Each audience is compared with its own baseline, so adding or permanently removing an audience does
not trigger an anomaly. A gap in the middle of an audience's history is treated as lost supply,
whereas a week whose row was rejected by the IVT rules is treated as unknown.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.arithmetic import safe_divide
from availcast.functions.dates import mondays, week_number
from availcast.operators.planning import with_unit_terms
from availcast.operators.skew import join_lookup
from availcast.policy import SERIES_KEYS
from availcast.session import materialize

SIGNALS = ("supply", "price", "ctr", "velocity")
ALERT_SCORE = 5.0

# Signals that are averaged over a week's rows, mapped to their source columns in the log.
_RATES = {"price": "cpm_inr", "ctr": "ctr_simulated", "velocity": "imp_velocity_per_hr"}

# Prior weight of the network's monthly seasonality, in cycles of a placement's own history.
_PRIOR_CYCLES = 2

# Half-width, in weeks, of the centred rolling median that each week is compared with.
_NEIGHBOUR_WEEKS = 6

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745

# Noise floor: a 2% change counts as noise even for the most stable placement.
_MIN_NOISE = 0.02

# Added to a ratio before taking its logarithm, so that a total loss has a finite score.
_LOG_OFFSET = 0.01


def anomaly_scores(
    flagged_log: DataFrame,
    ad_units: DataFrame,
    calendar: DataFrame,
    alert_score: float = ALERT_SCORE,
) -> DataFrame:
    """Compute signed robust z-scores and their largest magnitude per placement and week.

    Each signal is scored after removing event effects, trend and monthly seasonality. The output
    covers every week from a placement's first to its last. Placements with less history rely more
    on network-wide statistics.
    """
    weekly = materialize(
        with_unit_terms(
            _compute_log_deviations(flagged_log), ad_units, calendar
        ).select("ad_unit", "week_start", "week_factor", "audiences", "gap", *SIGNALS)
    )
    scored = _standardise(
        materialize(_remove_seasonality_and_trend(_remove_event_effects(weekly)))
    )
    abs_scores = (
        F.struct(F.abs(name).alias("size"), F.lit(name).alias("signal"))
        for name in SIGNALS
    )
    max_abs_score = F.col("largest.size")
    return scored.withColumn("largest", F.greatest(*abs_scores)).select(
        "ad_unit",
        "week_start",
        *(F.col(name).alias(f"{name}_score") for name in SIGNALS),
        max_abs_score.alias("anomaly_score"),
        F.when(max_abs_score > 0, F.col("largest.signal")).alias("main_signal"),
        (max_abs_score >= alert_score).alias("is_anomaly"),
    )


def _weekly_audience_signals(flagged_log: DataFrame) -> DataFrame:
    """Aggregate signals per series and logged week, each as a ratio to its series mean.

    Top-up rows add to supply and are weighted by volume; redelivered rows are deduplicated. A week
    with any invalid row gets null signals, because its remaining rows may be only a top-up.
    """
    supply = F.col("impressions_available")
    rows = flagged_log.select(
        "log_id", *SERIES_KEYS, "week_start", "is_ivt_flag", supply, *_RATES.values()
    )
    row_weight = F.coalesce(supply, F.lit(0)) + 1.0
    agg_exprs = {"supply": F.sum(supply)} | {
        name: _weighted_mean(F.col(source), row_weight)
        for name, source in _RATES.items()
    }
    weekly = (
        rows.distinct()
        .groupBy(*SERIES_KEYS, "week_start")
        .agg(
            *(
                F.when(F.max("is_ivt_flag") == 0, agg_exprs[name]).alias(name)
                for name in SIGNALS
            )
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    return weekly.select(
        "ad_unit",
        "week_start",
        F.lead("week_start")
        .over(series_window.orderBy("week_start"))
        .alias("next_logged"),
        (F.coalesce(F.avg("supply").over(series_window), F.lit(0.0)) + 1).alias(
            "weight"
        ),
        *(
            safe_divide(name, F.avg(name).over(series_window)).alias(name)
            for name in SIGNALS
        ),
    )


def _compute_log_deviations(flagged_log: DataFrame) -> DataFrame:
    """Compute each signal's log ratio to its logged audiences' baseline, per placement and week.

    Audiences are weighted by mean supply, and ``audiences`` is their effective sample size.
    ``gap`` is the logarithm of the weighted share of audiences present in the log.
    """
    weight = F.col("weight")
    is_logged = F.col("is_logged")
    weekly = (
        _fill_missing_weeks(_weekly_audience_signals(flagged_log))
        .groupBy("ad_unit", "week_start")
        .agg(
            (F.sum(weight) ** 2 / F.sum(weight**2)).alias("audiences"),
            _weighted_mean(is_logged.cast("int"), weight).alias("logged"),
            *(
                F.log(_weighted_mean(F.col(s), weight) + _LOG_OFFSET).alias(s)
                for s in SIGNALS
            ),
        )
    )
    next_logged = F.lead("week_start").over(
        Window.partitionBy("ad_unit").orderBy("week_start")
    )
    logged_share = F.when(is_logged, F.col("logged")).otherwise(0.0)
    return _fill_missing_weeks(
        weekly.withColumn("next_logged", next_logged)
    ).withColumn("gap", F.log((logged_share + _LOG_OFFSET) / (1 + _LOG_OFFSET)))


def _fill_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Fill gaps before ``next_logged`` with rows that have null signals and ``is_logged`` false."""
    week_starts = mondays(
        "week_start", F.coalesce(F.date_sub("next_logged", 7), "week_start")
    )
    is_logged = F.col("week") == F.col("week_start")
    signals = {name: F.when(is_logged, F.col(name)) for name in SIGNALS}
    return weekly.withColumn("week", F.explode(week_starts)).withColumns(
        {**signals, "is_logged": is_logged, "week_start": F.col("week")}
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return safe_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))


def _remove_event_effects(weekly: DataFrame) -> DataFrame:
    """Regress the log calendar factor out of each signal, using a network-wide slope."""
    log_factor = F.log("week_factor")
    slopes = (
        F.regr_slope(name, log_factor).alias(f"{name}_response") for name in SIGNALS
    )
    return join_lookup(weekly, weekly.agg(*slopes).fillna(0.0), ()).withColumns(
        {name: F.col(name) - F.col(f"{name}_response") * log_factor for name in SIGNALS}
    )


def _remove_seasonality_and_trend(weekly: DataFrame) -> DataFrame:
    """Subtract network seasonality, placement seasonality and a centred rolling median.

    Missing audiences are not a seasonal effect, so ``gap`` is added to supply only afterwards.
    """
    week_no = week_number("week_start")
    weekly = weekly.withColumn("phase", F.pmod(week_no, F.lit(policy.SEASON_WEEKS)))
    medians = (
        F.percentile_approx(name, 0.5).alias(f"{name}_cycle") for name in SIGNALS
    )
    # Safe to broadcast: one row per week of the season.
    network_seasonality = F.broadcast(weekly.groupBy("phase").agg(*medians))
    phase_window = Window.partitionBy("ad_unit", "phase")
    unit_window = Window.partitionBy("ad_unit")
    rolling_window = unit_window.orderBy(week_no).rangeBetween(
        -_NEIGHBOUR_WEEKS, _NEIGHBOUR_WEEKS
    )

    def estimate_unit_seasonality(name: str) -> Column:
        observed = F.collect_list(name).over(phase_window)
        values = F.sort_array(F.concat(observed, F.lit([0.0] * _PRIOR_CYCLES)))
        middle = F.ceil(F.size(values) / 2).cast("int")
        return (F.element_at(values, middle) + F.element_at(values, -middle)) / 2

    return (
        weekly.join(network_seasonality, "phase")
        .withColumns({name: F.col(name) - F.col(f"{name}_cycle") for name in SIGNALS})
        .repartition("ad_unit")
        .withColumns(
            {name: F.col(name) - estimate_unit_seasonality(name) for name in SIGNALS}
        )
        .withColumns(
            {
                name: F.col(name) - F.percentile(name, 0.5).over(rolling_window)
                for name in SIGNALS
            }
        )
        .withColumn("supply", F.coalesce("supply", F.lit(0.0)) + F.col("gap"))
        .select("ad_unit", "week_start", "audiences", *SIGNALS)
    )


def _standardise(weekly: DataFrame) -> DataFrame:
    """Convert residuals to robust z-scores using the larger of the placement and network MADs.

    A few dozen weeks can have low variance by chance, which would inflate the scores of ordinary
    noise. Residuals are first scaled to a single audience, since averaging reduces variance.
    """
    unit_window = Window.partitionBy("ad_unit")
    scaled = weekly.withColumns(
        {name: F.col(name) * F.sqrt("audiences") for name in SIGNALS}
    )
    # Exclude zero residuals: a week that is its own rolling median says nothing about the noise.
    abs_devs = {name: F.nullif(F.abs(name), F.lit(0.0)) for name in SIGNALS}
    network_mad = scaled.agg(
        *(
            F.percentile_approx(dev, 0.5).alias(f"{name}_usual")
            for name, dev in abs_devs.items()
        )
    )

    def z_score(name: str) -> Column:
        mad = F.greatest(
            F.median(abs_devs[name]).over(unit_window), F.col(f"{name}_usual")
        )
        sigma = F.greatest(mad / _MAD_PER_SIGMA, _MIN_NOISE * F.sqrt("audiences"))
        return F.col(name) / sigma

    return join_lookup(scaled, network_mad, ()).withColumns(
        {name: z_score(name) for name in SIGNALS}
    )
