"""DuckDB SQL equivalents of the pricing queries."""

from availcast.plans.common_sql import (
    CELL_KEYS,
    FLAGGED_CTE,
    safe_divide,
    history,
    rounded_mean,
)

_SLOPE = """CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0
                 ELSE regr_slope(y, x) END"""
_CORRELATION = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END"
_POINTS = f"""{FLAGGED_CTE},
points AS (
    SELECT ad_unit, cpm_inr::DOUBLE AS x, (100 * sell_through_rate)::DOUBLE AS y
    FROM valid WHERE cpm_inr IS NOT NULL AND sell_through_rate IS NOT NULL),
lines AS (
    SELECT ad_unit, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           min(x) AS lowest, max(x) AS highest, avg(x) AS current_cpm, avg(y) AS current_pct
    FROM points GROUP BY ALL HAVING min(x) < max(x))"""

CPM_DISTRIBUTION = f"""
WITH {FLAGGED_CTE}
SELECT ad_unit, min(cpm_inr)::DOUBLE AS min_cpm, {rounded_mean("cpm_inr")} AS avg_cpm,
       max(cpm_inr)::DOUBLE AS max_cpm, count(*) AS observations
FROM valid GROUP BY ALL ORDER BY avg_cpm DESC, ad_unit"""

CPM_PERCENTILES = f"""
WITH {FLAGGED_CTE},
priced AS (
    SELECT ad_unit, cpm_inr::DOUBLE AS price,
           sum(impressions_served) OVER (PARTITION BY ad_unit ORDER BY cpm_inr) AS sold_so_far,
           sum(impressions_served) OVER (PARTITION BY ad_unit) AS sold
    FROM valid WHERE cpm_inr IS NOT NULL)
SELECT ad_unit, count(*) AS prices,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90,
       min(price) FILTER (sold > 0 AND 4 * sold_so_far >= 3 * sold) AS served_weighted_p75
FROM priced GROUP BY ALL"""

PRICING_BENCHMARKS = f"WITH {history(CELL_KEYS)} SELECT * FROM benchmarks"

PRIVATE_DEAL_BREAK_EVEN = f"""
WITH {history(CELL_KEYS)}
SELECT *, CASE WHEN floor_cpm > 0 THEN avg_sell_through * avg_cpm / floor_cpm END
           AS break_even_fill,
       CASE break_even_fill < 0.85 WHEN true THEN 'private' WHEN false THEN 'open_auction' END
           AS recommendation
FROM benchmarks WHERE user_segment IS NOT NULL AND device_type IS NOT NULL"""

FLOOR_CLEARANCE = f"""
WITH {history(CELL_KEYS)}
SELECT {CELL_KEYS}, avg_cpm, floor_cpm, sum(sold)::BIGINT AS served,
       {safe_divide("100 * sum(sold * (cpm_inr < avg_cpm - 1e-6)::INT)", "sum(sold)")} AS below_avg_pct,
       {safe_divide("100 * sum(sold * (cpm_inr < floor_cpm - 1e-6)::INT)", "sum(sold)")}
           AS below_floor_pct
FROM (SELECT *, coalesce(impressions_served, 0) AS sold FROM valid WHERE cpm_inr IS NOT NULL)
JOIN benchmarks USING ({CELL_KEYS}) GROUP BY ALL"""

DEAL_PRICE_REVIEW = f"""
WITH {history(CELL_KEYS)}
SELECT rfp_id, deal_type, floor_cpm,
       committed_impressions * agreed_cpm_inr / 1000 AS deal_revenue_inr,
       committed_impressions * avg_sell_through * avg_cpm / 1000 AS open_auction_revenue_inr,
       {safe_divide("100 * (deal_revenue_inr - open_auction_revenue_inr)", "open_auction_revenue_inr")}
           AS uplift_pct,
       agreed_cpm_inr < floor_cpm - 1e-6 AS below_floor
FROM rfp_commitments
LEFT JOIN benchmarks ON user_segment = target_segment AND device_type = target_device"""

CELL_DEAL_SCENARIOS = f"""
WITH {history(CELL_KEYS)},
campaigns AS (
    SELECT {CELL_KEYS}, (51 * coalesce(sum(avail), 0) // (10 * count(*)))::BIGINT AS n,
           unnest(['Conservative', 'Base', 'Optimistic']) AS scenario_name,
           unnest([70, 85, 95]) AS fill_pct
    FROM history GROUP BY {CELL_KEYS}),
revenues AS (
    SELECT *, n * avg_sell_through * avg_cpm / 1000 AS auction,
           n * fill_pct * floor_cpm / 100000 AS private
    FROM campaigns JOIN benchmarks USING ({CELL_KEYS}))
SELECT {CELL_KEYS}, scenario_name || ' (' || fill_pct || '% fill)' AS scenario, scenario_name,
       n AS campaign_impressions,
       round_even(round(auction, 9), 0)::BIGINT AS open_auction_revenue_inr,
       round_even(round(private, 9), 0)::BIGINT AS pmp_revenue_inr,
       pmp_revenue_inr - open_auction_revenue_inr AS uplift_inr,
       round_even(round({safe_divide("1000 * (private - auction)", "auction")}, 8), 0) / 10
           AS revenue_uplift_pct,
       revenue_uplift_pct > 0 AS favourable
FROM revenues"""

PRICE_ELASTICITY = f"""
WITH {_POINTS}
SELECT ad_unit, count(*) AS points, {_SLOPE} AS slope, avg(y) - slope * avg(x) AS intercept,
       {_CORRELATION} AS r
FROM points GROUP BY ROLLUP (ad_unit) HAVING count(*) > 0"""

PRICE_TREND_LINE = f"""
WITH {_POINTS}
SELECT ad_unit, point_no, lowest + point_no * (highest - lowest) / 99 AS cpm,
       intercept + slope * cpm AS fitted_sell_through_pct
FROM (SELECT *, unnest(range(100))::INT AS point_no FROM lines)"""

FLOOR_CUT_WHAT_IF = f"""
WITH {_POINTS}
SELECT ad_unit, current_cpm, current_pct, 0.88 * current_cpm AS cut_cpm,
       least(greatest(intercept + slope * cut_cpm, 0), 98) AS expected_pct,
       100 * ({safe_divide("cut_cpm * expected_pct", "current_cpm * current_pct")} - 1)
           AS revenue_change_pct
FROM lines"""

WEEKEND_PRICE_ELASTICITY = f"""
WITH days AS (
    SELECT ad_unit, make_timestamp(epoch_us(requested_at))::DATE AS day,
           {rounded_mean("CASE WHEN is_served THEN cpm_inr END")} AS x,
           100 * count(*) FILTER (is_served) / count(*) AS y
    FROM (SELECT DISTINCT * FROM ad_requests) GROUP BY ALL)
SELECT ad_unit, isodow(day) >= 6 AS is_weekend, count(*) AS days, avg(x) AS avg_cpm,
       avg(y) AS avg_sell_through_pct, {_SLOPE} AS slope, {_CORRELATION} AS r
FROM days WHERE x IS NOT NULL GROUP BY ALL"""
