"""DuckDB SQL equivalents of the forecast queries that use the standard smoothing parameters."""

from availcast.plans.common_sql import (
    CELL_KEYS,
    DEAL_WEEKS_CTE,
    DELIVERED_CTE,
    smoothing,
    status,
)

_FIT_STATUS = "CASE WHEN s.n_obs >= 8 THEN 'ok' ELSE 'too_short' END AS fit_status"
_UPLIFT = "coalesce([1, 1, 1.22, 1.22, 1.08, 1.05][step], 1)"


def _plan_cte(keys: str) -> str:
    """Build the ``plan`` CTE: unrounded supply after uplift and buffer, with active deal demand."""
    return f"""{smoothing(keys)}, {DEAL_WEEKS_CTE},
plan AS (
    SELECT *, raw_forecast * {_UPLIFT} AS adjusted,
           adjusted * 0.85 AS supply, coalesce(booked, 0) / 6 AS demand
    FROM forecast
    LEFT JOIN (SELECT {keys}, week_start, sum(committed_impressions) AS booked
               FROM (SELECT *, 0 AS network FROM active) GROUP BY ALL)
    USING ({keys}, week_start))"""


HOLT_WINTERS_STATE = f"""
WITH RECURSIVE {smoothing(f"ad_unit, {CELL_KEYS}")}
SELECT ad_unit, {CELL_KEYS}, s.last_week, s.n_obs, {_FIT_STATUS}, level, trend,
       seasons[1] AS season_1, seasons[2] AS season_2, seasons[3] AS season_3,
       seasons[4] AS season_4, sse
FROM series s LEFT JOIN (FROM states WHERE t = n_obs) USING (ad_unit, {CELL_KEYS})"""

INVENTORY_FORECAST = f"""
WITH RECURSIVE {smoothing(CELL_KEYS)}
SELECT {CELL_KEYS}, step, last_week + 7 * step AS week_start, raw_forecast, {_FIT_STATUS}
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM series) s
LEFT JOIN forecast USING ({CELL_KEYS}, step)"""

FORECAST_BACKTEST = f"""
WITH RECURSIVE {smoothing(CELL_KEYS)}
SELECT {CELL_KEYS}, step, count(*) AS origins,
       avg(abs(ys[t + step] - raw_forecast)) AS holt_winters_mae,
       avg(abs(ys[t + step] - list_avg(ys[t - 3:t]))) AS moving_average_mae
FROM outlooks WHERE t + step <= n_obs GROUP BY ALL"""

EVENT_ADJUSTED_FORECAST = f"""
WITH RECURSIVE {smoothing("ad_unit")}
SELECT ad_unit, week_start, raw_forecast, coalesce(product(factor), 1) AS event_factor,
       raw_forecast * event_factor AS event_adjusted,
       0.85 * event_adjusted AS committable_after_buffer
FROM forecast LEFT JOIN ad_units USING (ad_unit)
LEFT JOIN traffic_calendar USING (market, week_start)
GROUP BY ad_unit, week_start, raw_forecast"""

FORECAST_SUMMARY = f"""
WITH RECURSIVE {_plan_cte("network")}
SELECT week_start, trunc(supply)::BIGINT AS committable, trunc(demand)::BIGINT AS committed,
       trunc(supply - demand)::BIGINT AS net, {status("supply - demand")} AS status,
       supply >= demand AS is_safe, committable / 1e6 AS committable_millions,
       committed / 1e6 AS committed_millions
FROM plan"""

CELL_INVENTORY_PLAN = f"""
WITH RECURSIVE {_plan_cte(CELL_KEYS)}
SELECT {CELL_KEYS}, week_start, trunc(raw_forecast)::BIGINT AS raw_forecast,
       trunc(adjusted)::BIGINT AS event_adjusted, trunc(supply)::BIGINT AS committable,
       trunc(demand)::BIGINT AS committed, trunc(supply - demand)::BIGINT AS net,
       {status("supply - demand")} AS status
FROM plan"""

CAMPAIGN_TOTALS = f"""
WITH RECURSIVE {_plan_cte(CELL_KEYS)}
SELECT {CELL_KEYS}, trunc(sum(supply))::BIGINT AS total_committable,
       (coalesce(sum(booked), 0) // 6)::BIGINT AS total_committed,
       trunc(sum(supply) - coalesce(sum(booked), 0) / 6)::BIGINT AS total_net,
       count(*) FILTER (supply < demand) AS risk_weeks
FROM plan GROUP BY ALL"""

AVAILABLE_TO_SELL = f"""
WITH RECURSIVE {_plan_cte(CELL_KEYS)}
SELECT {CELL_KEYS}, first(week_start ORDER BY supply - demand, week_start) AS tightest_week,
       trunc(6 * greatest(min(supply - demand), 0))::BIGINT AS largest_new_deal,
       trunc(sum(greatest(supply - demand, 0)))::BIGINT AS spare_impressions
FROM plan GROUP BY ALL"""

FESTIVAL_EXPOSURE = f"""
WITH RECURSIVE {_plan_cte(CELL_KEYS)}
SELECT {CELL_KEYS}, sum(supply - ordinary) AS uplift_impressions,
       sum(least(demand, greatest(supply, 0)) - least(demand, greatest(ordinary, 0)))
           AS committed_on_uplift,
       count(*) FILTER (supply >= demand AND ordinary < demand) AS weeks_safe_by_uplift
FROM (SELECT *, raw_forecast * 0.85 AS ordinary FROM plan) GROUP BY ALL"""

BUFFER_SENSITIVITY = f"""
WITH RECURSIVE {_plan_cte(CELL_KEYS)}
SELECT buffer_pct, count(step) AS overbooked_cell_weeks,
       count(DISTINCT ({CELL_KEYS})) FILTER (step IS NOT NULL) AS overbooked_cells,
       coalesce(sum(demand - adjusted * (1 - buffer_pct / 100)), 0) AS shortfall
FROM (SELECT unnest([0, 5, 10, 15, 20, 25, 30]) AS buffer_pct)
LEFT JOIN plan ON demand > adjusted * (1 - buffer_pct / 100)
GROUP BY buffer_pct"""

RFP_FORECAST_RISK = f"""
WITH RECURSIVE {_plan_cte(CELL_KEYS)}
SELECT rfp_id, count(*) FILTER (demand > cover) AS risk_weeks,
       coalesce(sum(committed_impressions / 6 * (1 - cover / demand)) FILTER (demand > cover), 0)
           AS impressions_at_risk
FROM active JOIN (SELECT *, greatest(supply, 0) AS cover FROM plan) USING ({CELL_KEYS}, week_start)
GROUP BY ALL"""

PROPOSED_DEAL_CHECK = f"""
WITH RECURSIVE {smoothing(CELL_KEYS)}, {DEAL_WEEKS_CTE},
proposals AS (
    FROM (SELECT DISTINCT ON (rfp_id) * FROM rfp_changes
          ORDER BY rfp_id, changed_at DESC, change_id DESC)
    ANTI JOIN rfp_commitments USING (rfp_id) WHERE NOT is_cancel),
weeks AS (
    SELECT rfp_id, week_start, (week_start - last_week) // 7 AS step,
           (level + step * trend + seasons[(step - 1) % 4 + 1]) * {_UPLIFT} * 0.85 * 6
           - coalesce(booked, 0) AS room
    FROM (WITH {DEAL_WEEKS_CTE.replace("rfp_commitments", "proposals")} FROM active)
    JOIN (FROM states WHERE t = n_obs) USING ({CELL_KEYS})
    LEFT JOIN (SELECT {CELL_KEYS}, week_start, sum(committed_impressions) AS booked
               FROM active GROUP BY ALL) USING ({CELL_KEYS}, week_start)
    WHERE week_start > last_week AND committed_impressions IS NOT NULL)
SELECT rfp_id,
       CASE WHEN committed_impressions <= max_impressions THEN 'fits'
            WHEN committed_impressions > max_impressions THEN 'overbooks' ELSE 'unknown' END
           AS verdict,
       tightest_week, max_impressions
FROM proposals
LEFT JOIN (SELECT rfp_id, first(week_start ORDER BY room, week_start) AS tightest_week,
                  floor(greatest(min(room), 0))::BIGINT AS max_impressions
           FROM weeks GROUP BY ALL) USING (rfp_id)"""

ROLLING_CAMPAIGN_PLAN = f"""
WITH RECURSIVE {smoothing(CELL_KEYS)}, {DEAL_WEEKS_CTE},
weeks AS (
    SELECT {CELL_KEYS}, last_week + 7 * (t - n_obs + 1) AS campaign_start,
           campaign_start + 7 * (step - 1) AS week_start,
           raw_forecast * {_UPLIFT} * 0.85 AS offer, ys[t + step] AS actual
    FROM outlooks)
SELECT {CELL_KEYS}, campaign_start, sum(offer) AS total_committable, sum(demand) AS total_committed,
       count(*) FILTER (demand > offer) AS risk_weeks,
       count(*) FILTER (demand <= offer AND demand > actual) AS missed_weeks
FROM (SELECT *, (SELECT coalesce(sum(committed_impressions), 0) / 6 FROM active a
                 WHERE a.week_start = w.week_start AND epoch(booked_at) < epoch(campaign_start)
                   AND target_segment = w.user_segment AND target_device = w.device_type) AS demand
      FROM weeks w)
GROUP BY ALL"""

MAKE_GOOD_PLAN = f"""
WITH RECURSIVE {_plan_cte(CELL_KEYS)}, {DELIVERED_CTE},
slots AS (
    SELECT *, sum(spare) OVER (PARTITION BY {CELL_KEYS} ORDER BY week_start) AS filled
    FROM (SELECT {CELL_KEYS}, week_start, greatest(floor(supply - demand), 0)::BIGINT AS spare
          FROM plan)),
claims AS (
    SELECT *, sum(need) OVER (PARTITION BY {CELL_KEYS} ORDER BY booked_at, rfp_id) AS claimed
    FROM (SELECT *, target_segment AS user_segment, target_device AS device_type,
                 due_impressions - valid_impressions AS need FROM delivered)
    WHERE need > 0)
SELECT rfp_id, week_start, impressions::BIGINT AS impressions
FROM (
    SELECT rfp_id, week_start,
           least(claimed, filled) - greatest(claimed - need, filled - spare) AS impressions
    FROM claims JOIN slots USING ({CELL_KEYS})
    UNION ALL
    SELECT rfp_id, NULL, least(need, claimed - coalesce(total, 0))
    FROM claims LEFT JOIN (SELECT {CELL_KEYS}, max(filled) AS total FROM slots GROUP BY ALL)
    USING ({CELL_KEYS}))
WHERE impressions > 0"""
