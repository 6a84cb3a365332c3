"""DuckDB SQL equivalents of the planning queries."""

from availcast.plans.common_sql import FLAGGED_CTE, safe_divide

_SPLIT = """
split AS (
    SELECT *, weekly_capacity::HUGEINT * (device_share * 10000)::BIGINT
                  * (segment_share * 10000)::BIGINT AS hundred_millionths
    FROM ad_units JOIN device_shares USING (ad_unit) JOIN segment_shares USING (ad_unit))"""

CAPACITY_ALLOCATION = f"""
WITH {_SPLIT},
factors AS (
    SELECT market, week_start, product(factor) AS product,
           list_reduce(list((factor * 10000)::HUGEINT), lambda a, b: a * b) AS numerator,
           list_reduce(list(10000::HUGEINT), lambda a, b: a * b) AS denominator
    FROM traffic_calendar GROUP BY market, week_start)
SELECT ad_unit, device_type, user_segment, week_start, coalesce(product, 1) AS week_factor,
       (hundred_millionths * coalesce(numerator, 1)
           // (100000000 * coalesce(denominator, 1)))::BIGINT AS planned_available
FROM (SELECT *, DATE '2024-12-02' + unnest([0, 7, 14, 21, 28, 35]) AS week_start FROM split)
LEFT JOIN factors USING (market, week_start)"""

CAPACITY_PLAN_VS_ACTUAL = f"""
WITH {FLAGGED_CTE}, {_SPLIT},
sides AS (
    SELECT ad_unit, device_type, user_segment, 'plan' AS side,
           (hundred_millionths // 100000000)::BIGINT AS planned
    FROM split
    UNION ALL BY NAME
    SELECT ad_unit, device_type, user_segment, 'log' AS side,
           sum(coalesce(impressions_available, 0)) / count(DISTINCT week_start) AS actual
    FROM valid GROUP BY ALL)
SELECT ad_unit, device_type, user_segment,
       CASE WHEN count(*) = 2 THEN 'both' ELSE max(side) END AS found_in,
       max(planned) AS planned_weekly, max(actual) AS actual_weekly,
       {safe_divide("100 * max(actual)", "max(planned)")} AS attainment_pct
FROM sides GROUP BY ALL"""

EXPECTED_DELIVERY = """
WITH rated AS (
    SELECT log_id, impressions_available, impressions_served,
           (base_fill_rate * 10000)::HUGEINT
               * CASE WHEN device_type = 'mobile' THEN 107 ELSE 100 END
               * CASE WHEN ad_format = 'video' THEN 112 ELSE 100 END
               * CASE WHEN EXISTS (FROM traffic_calendar c WHERE factor < 1 AND c.market = u.market
                                   AND c.week_start = l.week_start) THEN 78 ELSE 100 END AS raw
    FROM (SELECT DISTINCT * FROM inventory_log) l LEFT JOIN ad_units u USING (ad_unit))
SELECT log_id, rate / 1e10 AS expected_rate,
       (impressions_available * rate // 10000000000)::BIGINT AS expected_served,
       impressions_served - expected_served AS served_gap
FROM (SELECT *, CASE WHEN raw > 9800000000 THEN 9800000000 ELSE raw END AS rate FROM rated)"""

EVENT_UPLIFT_MEASUREMENT = f"""
WITH {FLAGGED_CTE},
weeks AS (
    SELECT ad_unit, market, week_start, planned_factor,
           sum(coalesce(impressions_available, 0)) AS supply
    FROM valid JOIN ad_units USING (ad_unit)
    LEFT JOIN (SELECT market, week_start, product(factor) AS planned_factor
               FROM traffic_calendar GROUP BY ALL) USING (market, week_start)
    GROUP BY ALL),
baselines AS (
    SELECT ad_unit, avg(supply) AS baseline FROM weeks WHERE planned_factor IS NULL GROUP BY ALL)
SELECT market, week_start, count(*) AS units, planned_factor,
       {safe_divide("sum(supply)", "sum(baseline)")} AS measured_factor
FROM weeks JOIN baselines USING (ad_unit) WHERE planned_factor IS NOT NULL GROUP BY ALL"""

RATE_CARD_PRICING = """
SELECT request_id, make_timestamp(epoch_us(requested_at))::DATE AS request_date,
       date_trunc('week', request_date)::DATE AS week_start,
       isodow(request_date) >= 6 AS is_weekend,
       (base_cpm_inr * CASE WHEN is_weekend THEN 0.82 ELSE 1.00 END)::DECIMAL(20, 4)
           AS list_cpm_inr,
       (cpm_inr - list_cpm_inr)::DECIMAL(20, 4) AS price_gap_inr
FROM (SELECT DISTINCT * FROM ad_requests) LEFT JOIN ad_units USING (ad_unit)"""

REVENUE_RECONCILIATION = """
WITH derived AS (
    SELECT DISTINCT *, impressions_served * (cpm_inr * 100)::HUGEINT AS worth,
           sign(worth) * ((abs(worth) + 499 + abs(worth) // 1000 % 2) // 1000) AS paise
    FROM inventory_log)
SELECT log_id, (paise::BIGINT * 0.01)::DECIMAL(18, 2) AS derived_revenue_inr,
       (revenue_inr - derived_revenue_inr)::DECIMAL(18, 2) AS gap_inr,
       CASE WHEN revenue_inr = 0 AND impressions_served > 0 THEN 'unbilled'
            WHEN gap_inr IS NULL THEN 'unknown'
            WHEN abs(gap_inr) <= 0.01 + impressions_served * 0.000005 THEN 'match'
            ELSE 'mismatch' END AS billing_status
FROM derived"""
