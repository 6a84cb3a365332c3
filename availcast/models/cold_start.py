"""Cold-start supply forecasts for placements and audiences with too little history to fit a model.

A new series starts from a prior: its planned capacity times the plan attainment of similar
established series or, without a plan, their supply level. Its observations are then weighted by
credibility (Bühlmann, 1967), which increases with their count and with the variance between
peers. The seasonal profile is pooled across all established series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.arithmetic import safe_divide
from availcast.functions.dates import add_weeks
from availcast.models.holt_winters import is_fittable
from availcast.models.seasonal_level import seasonally_adjusted, seasonal_index_at
from availcast.models.series import array_sum
from availcast.operators.skew import join_lookup
from availcast.policy import SEASON_WEEKS, SERIES_KEYS
from availcast.session import materialize

# Peer groups, from broadest to narrowest. Each group's statistics are shrunk toward its parent
# group's, with a prior weight of _PRIOR_PEERS series.
_PEER_GROUPS = {
    "network": (),
    "format": ("ad_format", "device_type"),
    "placement": ("ad_unit",),
}
_PRIOR_PEERS = 3

# Half-life of the exponential decay applied to an established series' observations.
_HALF_LIFE_WEEKS = SEASON_WEEKS


def cold_start_forecast(
    series: DataFrame,
    planned: DataFrame,
    ad_units: DataFrame,
    horizon: int = policy.HORIZON_WEEKS,
) -> DataFrame:
    """Forecast series with under two seasons of history, including planned series not yet logged.

    ``basis`` identifies the source of ``prior_weekly``. ``own_weight`` is the credibility weight
    of the series' ``weeks_observed`` relative to that prior.
    """
    all_series = series.join(
        planned.filter(F.col("planned_weekly") > 0), list(SERIES_KEYS), "full"
    )
    all_series = materialize(
        join_lookup(
            all_series.fillna({"n_obs": 0}),
            ad_units.select("ad_unit", "ad_format"),
            ["ad_unit"],
        )
    )
    established = materialize(_with_level_and_noise(all_series.filter(is_fittable())))

    new_series = join_lookup(
        all_series.filter(~is_fittable()), _seasonal_profile(established), ()
    )
    for name, keys in _PEER_GROUPS.items():
        new_series = join_lookup(
            new_series,
            established.groupBy(*keys).agg(_peer_summary().alias(name)),
            keys,
        )
        new_series = new_series.withColumns(
            {
                source: _blend_with_peer_group(source, name)
                for source in ("plan", "peers")
            }
        )

    n_reported = F.coalesce(F.size(_weeks_with_supply("values")), F.lit(0))
    evidence = n_reported * F.col("prior.spread")
    credibility = F.coalesce(
        safe_divide(evidence, evidence + F.col("prior.noise")), F.signum(n_reported)
    )
    own_weight = F.col("own_weight")
    observed_level = F.coalesce(_mean_level(seasonally_adjusted()), F.lit(0.0))
    prior_level = F.coalesce("prior.weekly", F.lit(0.0))
    return (
        new_series.withColumn("prior", _prior_level())
        .withColumn("own_weight", credibility)
        .withColumn(
            "level", observed_level**own_weight * prior_level ** (1 - own_weight)
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *SERIES_KEYS,
            add_weeks(all_series.agg(F.max("last_week")).scalar(), F.col("step")).alias(
                "week_start"
            ),
            F.col("n_obs").alias("weeks_observed"),
            F.coalesce("prior.basis", F.lit("none")).alias("basis"),
            F.col("prior.weekly").alias("prior_weekly"),
            "own_weight",
            (F.col("level") * seasonal_index_at(F.col("step"))).alias("forecast"),
        )
    )


def _weeks_with_supply(values: Column | str) -> Column:
    """Filter to weeks with positive supply. Zero is nearly always missing data, not low supply."""
    return F.filter(values, lambda value: value > 0)


def _mean_level(values: Column | str) -> Column:
    return safe_divide(
        array_sum(_weeks_with_supply(values)), F.size(_weeks_with_supply(values))
    )


def _with_level_and_noise(series: DataFrame) -> DataFrame:
    """Add recency-weighted ``level`` (mean) and ``noise`` (relative variance) of reported weeks."""

    def recency_weight(value: Column, week: Column) -> Column:
        return F.signum(value) * 0.5 ** ((F.col("n_obs") - week) / _HALF_LIFE_WEEKS)

    def weighted_moment(power: int) -> Column:
        terms = F.zip_with(
            "values", "weights", lambda value, weight: value**power * weight
        )
        return safe_divide(array_sum(terms), array_sum("weights"))

    return (
        series.filter(F.array_max("values") > 0)
        .withColumn("weights", F.transform("values", recency_weight))
        .withColumn("level", weighted_moment(1))
        .withColumn(
            "noise",
            F.greatest(weighted_moment(2) / F.col("level") ** 2 - 1, F.lit(0.0)),
        )
        .drop("weights")
    )


def _seasonal_profile(established: DataFrame) -> DataFrame:
    """Return one row of pooled multiplicative seasonal indices, starting with next week's."""

    def seasonal_index(phase: int) -> Column:
        def is_in_phase(_: Column, week: Column) -> Column:
            return F.pmod(week - F.col("n_obs"), F.lit(SEASON_WEEKS)) == phase

        ratio = safe_divide(
            _mean_level(F.filter("values", is_in_phase)), _mean_level("values")
        )
        return F.coalesce(F.avg(ratio), F.lit(1.0))

    return established.agg(
        F.array(*map(seasonal_index, range(SEASON_WEEKS))).alias("shape")
    )


def _peer_summary() -> Column:
    """Aggregate log-scale statistics of a peer group's plan attainment and supply level."""

    def summarise(value: Column) -> Column:
        log_value = F.log(value)
        return F.struct(
            F.count(log_value).alias("peers"),
            F.avg(log_value).alias("typical"),
            F.var_samp(log_value).alias("spread"),
            F.avg("noise").alias("noise"),
        )

    attainment = summarise(safe_divide("level", "planned_weekly"))
    return F.struct(attainment.alias("plan"), summarise(F.col("level")).alias("peers"))


def _blend_with_peer_group(source: str, group: str) -> Column:
    """Blend the parent statistics with a narrower peer group's, weighted by its series count."""
    group_stats = F.col(f"{group}.{source}").withField("group", F.lit(group))
    if not _PEER_GROUPS[group]:
        return group_stats
    parent_stats = F.col(source)
    group_weight = group_stats["peers"] / (group_stats["peers"] + _PRIOR_PEERS)
    blended = group_stats
    for stat in ("typical", "spread", "noise"):
        estimate = parent_stats[stat] + group_weight * (
            group_stats[stat] - parent_stats[stat]
        )
        blended = blended.withField(stat, F.coalesce(estimate, parent_stats[stat]))
    return F.when(group_stats["peers"] > 0, blended).otherwise(parent_stats)


def _prior_level() -> Column:
    """Select the first available prior: peer-adjusted plan, unadjusted plan, then peer level."""

    def build_prior(
        basis: Column, weekly: Column, spread: Column, noise: Column
    ) -> Column:
        fields = {"basis": basis, "weekly": weekly, "spread": spread, "noise": noise}
        return F.when(
            weekly > 0, F.struct(*(f.alias(name) for name, f in fields.items()))
        )

    def build_peer_prior(source: str, scale: Column) -> Column:
        stats = F.col(source)
        basis = F.concat(F.lit(f"{source}_by_"), stats["group"])
        return build_prior(
            basis, scale * F.exp(stats["typical"]), stats["spread"], stats["noise"]
        )

    plan = F.col("planned_weekly").cast("double")
    null_double = F.lit(None).cast("double")
    return F.coalesce(
        build_peer_prior("plan", plan),
        build_prior(F.lit("plan"), plan, null_double, null_double),
        build_peer_prior("peers", F.lit(1.0)),
    )
