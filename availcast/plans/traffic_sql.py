"""DuckDB SQL equivalents of the traffic queries."""

from availcast.plans.common_sql import (
    CELL_KEYS,
    FLAGGED_CTE,
    SUM_SERVED,
    safe_divide,
    rounded_mean,
)

FLAG_IVT = f"""
WITH {FLAGGED_CTE}
SELECT log_id, high_ctr, high_velocity, unbillable, is_ivt_flag FROM flagged"""

IVT_IMPACT = f"""
WITH {FLAGGED_CTE}
SELECT is_ivt_flag, count(*) AS row_count, {SUM_SERVED} AS impressions_affected,
       round(sum(revenue_inr))::BIGINT AS revenue_inr,
       {rounded_mean("ctr_simulated * 100")} AS avg_ctr_pct
FROM flagged GROUP BY ALL"""

IVT_SHARE = f"""
WITH {FLAGGED_CTE}
SELECT traffic_class, count(log_id) AS row_count,
       {safe_divide("100 * count(log_id)", "(SELECT count(*) FROM flagged)")} AS share_pct
FROM (VALUES ('Valid Traffic', 0), ('IVT Flagged', 1)) classes(traffic_class, is_ivt_flag)
LEFT JOIN flagged USING (is_ivt_flag) GROUP BY traffic_class"""

IVT_RATE_BY_UNIT = f"""
WITH {FLAGGED_CTE}
SELECT ad_unit, sum(1 - is_ivt_flag)::BIGINT AS valid_rows,
       sum(is_ivt_flag)::BIGINT AS flagged_rows, 100 * sum(is_ivt_flag) / count(*) AS ivt_rate_pct
FROM flagged GROUP BY ALL"""

IVT_RULE_BREAKDOWN = f"""
WITH {FLAGGED_CTE}
SELECT *, {safe_divide("100 * available", "sum(available) OVER (PARTITION BY week_start)")}
           AS supply_share_pct
FROM (
    SELECT week_start, high_ctr, high_velocity, unbillable, count(*) AS row_count,
           sum(coalesce(impressions_available, 0))::BIGINT AS available,
           sum(coalesce(revenue_inr, 0))::DECIMAL(28, 2) AS revenue_inr
    FROM flagged GROUP BY ALL)"""

IVT_UNIT_EXCLUSION = f"""
WITH {FLAGGED_CTE},
units AS (SELECT ad_unit, 25 * sum(is_ivt_flag) > count(*) AS barred FROM flagged GROUP BY ALL)
SELECT {CELL_KEYS}, coalesce(sum(impressions_available), 0)::BIGINT AS valid_available,
       coalesce(sum(impressions_available) FILTER (barred), 0)::BIGINT AS excluded_available,
       coalesce(sum(impressions_available) FILTER (NOT barred), 0)::BIGINT AS sellable_available,
       count(DISTINCT ad_unit) FILTER (barred) AS excluded_units
FROM valid JOIN units USING (ad_unit) GROUP BY ALL"""

VALID_CAMPAIGN_TRAFFIC = f"""
WITH {FLAGGED_CTE}
SELECT log_id, week_start, ad_unit, device_type, user_segment,
       impressions_available, impressions_served,
       {safe_divide("impressions_served", "impressions_available")} AS sell_through,
       {safe_divide("100 * impressions_served", "impressions_available")} AS sell_through_pct
FROM valid WHERE week_start BETWEEN DATE '2024-10-14' AND DATE '2024-11-30'"""

INPUT_QUALITY_AUDIT = """
WITH log_faults AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(DISTINCT log_id) AS repeated_id,
           count(*) - count(DISTINCT (week_start, ad_unit, device_type, user_segment))
               AS repeated_grain,
           count(*) FILTER (device_type IS NULL OR user_segment IS NULL) AS missing_label,
           count(*) FILTER (
               impressions_available IS NULL OR impressions_served IS NULL OR revenue_inr IS NULL
               OR cpm_inr IS NULL OR sell_through_rate IS NULL OR ctr_simulated IS NULL
               OR imp_velocity_per_hr IS NULL) AS missing_measure,
           count(*) FILTER (device_type NOT IN ('mobile', 'desktop', 'tablet', 'tv'))
               AS unknown_device,
           count(*) FILTER (ad_unit NOT IN (SELECT ad_unit FROM ad_units)) AS unlisted_unit,
           count(*) FILTER (impressions_served > impressions_available) AS over_served,
           count(*) FILTER (revenue_inr < 0) AS negative_revenue
    FROM inventory_log),
deal_faults AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (target_segment IS NULL OR target_device IS NULL) AS missing_target,
           count(*) FILTER ((start_date <= end_date) IS NOT TRUE) AS bad_flight,
           count(*) FILTER (committed_impressions IS NULL OR agreed_cpm_inr IS NULL)
               AS missing_terms
    FROM rfp_commitments)
SELECT check_name, checked_rows, failed_rows FROM (
    UNPIVOT log_faults ON * EXCLUDE (checked_rows) INTO NAME check_name VALUE failed_rows)
UNION ALL
SELECT check_name, checked_rows, failed_rows FROM (
    UNPIVOT deal_faults ON * EXCLUDE (checked_rows) INTO NAME check_name VALUE failed_rows)"""
