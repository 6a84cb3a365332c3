"""DuckDB SQL fragments shared by the reference queries. Each ``*_CTE`` is a list of CTEs."""

FLAGGED_CTE = """
flagged AS (
    SELECT *, (high_ctr OR high_velocity OR unbillable)::INT AS is_ivt_flag
    FROM (
        SELECT *,
               (ctr_simulated > 0.35) IS TRUE AS high_ctr,
               (imp_velocity_per_hr > 400) IS TRUE AS high_velocity,
               (revenue_inr = 0 AND impressions_served > 0) IS TRUE AS unbillable
        FROM inventory_log)),
valid AS (SELECT * FROM flagged WHERE is_ivt_flag = 0),
valid_cells AS (SELECT * FROM valid WHERE user_segment IS NOT NULL AND device_type IS NOT NULL)"""

DEAL_WEEKS_CTE = """
flight_weeks AS (
    SELECT *, target_segment AS user_segment, target_device AS device_type,
           (least(end_date, week_start + 6) - greatest(start_date, week_start) + 1)::INT
               AS flight_days
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('week', start_date), end_date, INTERVAL 7 DAY))::DATE AS week_start
        FROM rfp_commitments WHERE start_date <= end_date)),
active AS (SELECT * FROM flight_weeks WHERE flight_days >= 4)"""

DELIVERED_CTE = """
traced AS (
    SELECT * FROM (SELECT DISTINCT * FROM deal_deliveries)
    LEFT JOIN (SELECT DISTINCT log_id, week_start, is_ivt_flag FROM flagged) USING (log_id)),
delivered AS (
    SELECT d.*, coalesce(on_valid, 0)::BIGINT AS valid_impressions,
           coalesce(on_invalid, 0)::BIGINT AS invalid_impressions,
           coalesce(on_none, 0)::BIGINT AS pending_impressions,
           CASE WHEN start_date <= end_date AND last_day IS NOT NULL
                THEN committed_impressions * greatest(least(end_date, last_day) - start_date + 1, 0)
                     // (end_date - start_date + 1) END AS due_impressions
    FROM (SELECT *, (SELECT max(week_start) + 6 FROM valid) AS last_day FROM rfp_commitments) d
    LEFT JOIN (SELECT rfp_id, sum(impressions_delivered) FILTER (is_ivt_flag = 0) AS on_valid,
                      sum(impressions_delivered) FILTER (is_ivt_flag = 1) AS on_invalid,
                      sum(impressions_delivered) FILTER (is_ivt_flag IS NULL) AS on_none
               FROM traced GROUP BY ALL) USING (rfp_id))"""

CELL_KEYS = "user_segment, device_type"
SUM_AVAILABLE = "sum(impressions_available)::BIGINT"
SUM_SERVED = "sum(impressions_served)::BIGINT"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for double-precision division that returns null on a zero denominator."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for an exact ratio, rounded half away from zero to two decimal places."""
    n = f"(({numerator}) * 1000000)::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT * 10000"
    return f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) / 100)"


def rounded_mean(value: str) -> str:
    """Build SQL for an exact mean, rounded half away from zero to two decimal places."""
    return rounded_ratio(f"sum({value})", f"count({value})")


def sell_through_band(sold: str, supply: str) -> str:
    """Build SQL that classifies sell-through as high, medium or low."""
    return f"""CASE WHEN {supply} = 0 THEN NULL
                    WHEN {sold}::HUGEINT * 100 >= {supply}::HUGEINT * 78 THEN 'high'
                    WHEN {sold}::HUGEINT * 100 >= {supply}::HUGEINT * 65 THEN 'medium'
                    WHEN {sold} + {supply} IS NOT NULL THEN 'low' END"""


def status(net: str) -> str:
    """Build SQL that derives the booking status from net availability."""
    return f"CASE WHEN {net} < 0 THEN 'OVERBOOKED ⚠' WHEN {net} >= 0 THEN 'SAFE ✓' END"


def history(keys: str = "") -> str:
    """Build CTEs for weekly valid traffic metrics (``history``) and their ``benchmarks``."""
    prefix = f"{keys}, " if keys else ""
    return f"""{FLAGGED_CTE},
history AS (
    SELECT {prefix}week_start, {SUM_AVAILABLE} AS avail, {SUM_SERVED} AS served,
           sum(revenue_inr)::DECIMAL(28, 2) AS revenue, avg(cpm_inr) AS avg_cpm,
           {safe_divide(SUM_SERVED, SUM_AVAILABLE)} AS sell_through
    FROM valid GROUP BY ALL),
benchmarks AS (
    SELECT {prefix}count(*) AS weeks, avg(h.avg_cpm) AS avg_cpm,
           avg(sell_through) AS avg_sell_through, quantile_cont(h.avg_cpm, 0.75) AS floor_cpm
    FROM history h GROUP BY ALL)"""


def smoothing(keys: str) -> str:
    """Build the exponential smoothing CTEs: ``series``, weekly ``states`` and ``forecast``.

    Requires ``WITH RECURSIVE``. Use the key ``network`` for a single network-wide series.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(","))
    return f"""{FLAGGED_CTE},
points AS (
    SELECT {keys}, week_start, coalesce(sum(impressions_available), 0)::DOUBLE AS y
    FROM (SELECT *, 0 AS network FROM valid) WHERE {keys_not_null} GROUP BY ALL),
series AS (
    SELECT {keys}, max(week_start) AS last_week, count(*)::INT AS n_obs,
           list(coalesce(y, 0) ORDER BY week_start) AS ys
    FROM (
        SELECT {keys}, unnest(generate_series(
            min(week_start), (SELECT max(week_start) FROM valid), INTERVAL 7 DAY))::DATE
            AS week_start
        FROM points GROUP BY {keys})
    LEFT JOIN points USING ({keys}, week_start) GROUP BY ALL),
states AS (
    SELECT *, 0 AS t, list_sum(ys[1:4]) / 4 AS level, (list_sum(ys[5:8]) / 4 - level) / 4 AS trend,
           [ys[1] - level, ys[2] - level, ys[3] - level, ys[4] - level] AS seasons, 0::DOUBLE AS sse
    FROM series WHERE n_obs >= 8
    UNION ALL
    SELECT {keys}, last_week, n_obs, ys, t + 1, level + trend + e / 2, trend + e / 8,
           [seasons[2], seasons[3], seasons[4], seasons[1] + e / 4], sse + e * e
    FROM (SELECT *, ys[t + 1] - level - trend - seasons[1] AS e FROM states WHERE t < n_obs)),
outlooks AS (
    SELECT *, level + step * trend + seasons[(step - 1) % 4 + 1] AS raw_forecast
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM states WHERE t >= 8)),
forecast AS (
    SELECT {keys}, step, last_week + 7 * step AS week_start, raw_forecast
    FROM outlooks WHERE t = n_obs)"""
