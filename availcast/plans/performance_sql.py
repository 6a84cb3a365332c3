"""DuckDB SQL equivalents of the sales performance queries."""

from availcast.plans.common_sql import (
    SUM_AVAILABLE,
    CELL_KEYS,
    FLAGGED_CTE,
    SUM_SERVED,
    sell_through_band,
    safe_divide,
    history,
    rounded_mean,
    rounded_ratio,
)

_ROUNDED_PCT = rounded_ratio("100 * sum(impressions_served)", SUM_AVAILABLE)
_ROUNDED_CPM = rounded_mean("cpm_inr")
_WHOLE_REVENUE = "round(sum(revenue_inr))::BIGINT"
_WEEKLY_PCT = safe_divide("100 * served", "avail")

WEEKLY_SELL_THROUGH = f"""
WITH {FLAGGED_CTE}
SELECT week_start, {SUM_AVAILABLE} AS total_available, {SUM_SERVED} AS total_served,
       {_ROUNDED_PCT} AS sell_through_pct, {_ROUNDED_CPM} AS avg_cpm_inr,
       {_WHOLE_REVENUE} AS total_revenue_inr
FROM valid GROUP BY ALL ORDER BY week_start"""

SEGMENT_PERFORMANCE = f"""
WITH {FLAGGED_CTE}
SELECT {CELL_KEYS}, {SUM_AVAILABLE} AS segment_inventory, {SUM_SERVED} AS segment_served,
       {_ROUNDED_PCT} AS avg_sell_through_pct, {_ROUNDED_CPM} AS avg_cpm_inr,
       {_WHOLE_REVENUE} AS total_revenue_inr
FROM valid GROUP BY ALL ORDER BY avg_cpm_inr DESC, {CELL_KEYS}"""

AD_UNIT_PERFORMANCE = f"""
WITH {FLAGGED_CTE}
SELECT ad_unit, {SUM_AVAILABLE} AS total_available, {_ROUNDED_PCT} AS sell_through_pct,
       {_ROUNDED_CPM} AS avg_cpm_inr, {_WHOLE_REVENUE} AS revenue_inr
FROM valid GROUP BY ALL ORDER BY revenue_inr DESC, ad_unit"""

INVENTORY_CUBE = f"""
WITH {FLAGGED_CTE}
SELECT coalesce(nullif(concat_ws('+',
           CASE WHEN grouping(week_start) = 0 THEN 'week' END,
           CASE WHEN grouping(ad_format) = 0 THEN 'format' END,
           CASE WHEN grouping(device_type) = 0 THEN 'device' END,
           CASE WHEN grouping(user_segment) = 0 THEN 'segment' END), ''), 'all') AS grain,
       week_start, ad_format, device_type, user_segment,
       {SUM_AVAILABLE} AS total_available, {SUM_SERVED} AS total_served,
       sum(revenue_inr)::DECIMAL(28, 2) AS revenue_inr,
       {safe_divide("100 * sum(impressions_served)", SUM_AVAILABLE)} AS sell_through_pct,
       avg(cpm_inr) AS avg_cpm_inr
FROM valid LEFT JOIN ad_units USING (ad_unit)
GROUP BY CUBE (week_start, ad_format, device_type, user_segment) HAVING count(*) > 0"""

SELL_THROUGH_TREND = f"""
WITH {history("user_segment")}
SELECT user_segment, week_start, {_WEEKLY_PCT} AS sell_through_pct,
       avg({_WEEKLY_PCT}) OVER (PARTITION BY user_segment) AS period_mean_pct,
       78::DOUBLE AS target_pct, {sell_through_band("served", "avail")} AS band
FROM history"""

SELL_THROUGH_KPIS = f"""
WITH {history("ad_unit")}
SELECT ad_unit, count(pct) AS weeks, avg(pct) AS avg_pct, max(pct) AS peak_pct,
       min(pct) AS lowest_pct
FROM (SELECT ad_unit, {_WEEKLY_PCT} AS pct FROM history) GROUP BY ALL"""

LOW_SELL_THROUGH_RUNS = f"""
WITH {history("ad_unit")},
low AS (
    SELECT ad_unit, week_start, avail - coalesce(served, 0) AS unsold,
           lag(week_start) OVER (PARTITION BY ad_unit ORDER BY week_start) AS previous
    FROM history WHERE coalesce(served, 0) < 0.65 * avail),
numbered AS (
    SELECT *, count(*) FILTER (previous IS DISTINCT FROM week_start - 7)
                  OVER (PARTITION BY ad_unit ORDER BY week_start) AS run
    FROM low)
SELECT ad_unit, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS weeks,
       sum(unsold)::BIGINT AS unsold_impressions
FROM numbered GROUP BY ad_unit, run"""

UNSOLD_INVENTORY = f"""
WITH {FLAGGED_CTE},
units AS (
    SELECT ad_unit, sum(unsold)::BIGINT AS unsold_impressions,
           sum(unsold * coalesce(cpm_inr, 0)) AS worth
    FROM (SELECT *, greatest(coalesce(impressions_available - impressions_served, 0), 0) AS unsold
          FROM valid)
    GROUP BY ALL)
SELECT ad_unit, unsold_impressions, worth / 1000 AS unsold_value_inr,
       row_number() OVER ranking AS value_rank,
       {safe_divide("100 * sum(worth) OVER ranking", "sum(worth) OVER ()")} AS cumulative_share_pct
FROM units WINDOW ranking AS (ORDER BY worth DESC, ad_unit)"""
