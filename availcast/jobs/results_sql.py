"""DuckDB reference queries for the job outputs that do not depend on a fitted model."""

from availcast.plans.audiences_sql import SEGMENTS
from availcast.plans.common_sql import (
    SUM_AVAILABLE,
    CELL_KEYS,
    DEAL_WEEKS_CTE,
    DELIVERED_CTE,
    FLAGGED_CTE,
    SUM_SERVED,
    safe_divide,
    history,
)

_FORECASTS = (
    "(SELECT coalesce(max(week_start) - min(week_start) >= 49, false)::INT FROM valid)"
)

PREPARE_INVENTORY_STORE = f"""
WITH {FLAGGED_CTE}
SELECT count(*) AS log_rows, count(*) FILTER (is_ivt_flag = 1) AS flagged_rows,
       100 * avg(is_ivt_flag) AS flagged_pct, {SUM_AVAILABLE} AS total_available,
       sum(revenue_inr)::DECIMAL(28, 2) AS total_revenue_inr,
       100 * avg(sell_through_rate) FILTER (is_ivt_flag = 0) AS avg_sell_through_pct,
       (SELECT count(*) FROM rfp_commitments) AS deal_rows
FROM flagged"""

DEALS_CSV_EXCHANGE = "SELECT * FROM rfp_commitments"

WEEKLY_HISTORY = f"WITH {history(CELL_KEYS)} SELECT * FROM history"

SEGMENT_ANALYSIS = (
    f"WITH {SEGMENTS} SELECT * FROM segments ORDER BY avg_cpm DESC, {CELL_KEYS}"
)

CHART_DATASETS = f"""
WITH {history()}
SELECT 'sell_through_trend' AS dataset, count(*) AS row_count, 100 * avg(sell_through) AS headline
FROM history
UNION ALL SELECT 'price_scatter', least(count(*), 400), NULL FROM valid
UNION ALL SELECT 'forecast_vs_commitments', 6 * {_FORECASTS}, NULL
UNION ALL SELECT 'deal_scenarios', 3 * {_FORECASTS}, NULL
UNION ALL SELECT 'cpm_heatmap', count(price), max(price)
          FROM (SELECT avg(cpm_inr) AS price FROM valid_cells GROUP BY {CELL_KEYS})
UNION ALL SELECT 'ivt_by_unit', count(DISTINCT ad_unit), 100 * avg(is_ivt_flag) FROM flagged"""

SQL_REPORT_PACK = f"""
WITH {FLAGGED_CTE}
SELECT 'weekly_sell_through' AS report, count(DISTINCT week_start) AS row_count,
       {SUM_AVAILABLE} AS impressions
FROM valid
UNION ALL SELECT 'segment_performance', count(DISTINCT ({CELL_KEYS})), {SUM_AVAILABLE} FROM valid
UNION ALL SELECT 'ad_unit_performance', count(DISTINCT ad_unit), {SUM_AVAILABLE} FROM valid
UNION ALL SELECT 'ivt_impact', count(DISTINCT is_ivt_flag), {SUM_SERVED} FROM flagged
UNION ALL SELECT 'overbooking_check', count(DISTINCT (week_start, {CELL_KEYS})), {SUM_AVAILABLE}
          FROM valid WHERE week_start BETWEEN DATE '2024-10-14' AND DATE '2024-11-30'
UNION ALL SELECT 'cpm_distribution', count(DISTINCT ad_unit), NULL FROM valid"""

PRESALES_FULL_RUN = f"""
WITH {FLAGGED_CTE},
sizes AS (
    SELECT count(DISTINCT week_start) AS weeks, count(DISTINCT ({CELL_KEYS})) AS cells,
           {_FORECASTS} AS forecasts
    FROM valid)
SELECT 'prepare' AS stage, 'inventory_log' AS dataset, count(*) AS row_count FROM flagged
UNION ALL SELECT 'prepare', 'rfp_commitments', count(*) FROM rfp_commitments
UNION ALL SELECT 'forecast', 'weekly_history', weeks FROM sizes
UNION ALL SELECT 'forecast', 'segment_analysis', cells FROM sizes
UNION ALL SELECT 'forecast', 'forecast_results', 6 * forecasts FROM sizes
UNION ALL SELECT 'forecast', 'pmp_model', 3 * forecasts FROM sizes
UNION ALL SELECT 'charts', 'sell_through_trend', weeks FROM sizes
UNION ALL SELECT 'charts', 'ivt_by_unit', count(DISTINCT ad_unit) FROM flagged
UNION ALL SELECT 'report', 'sell_through_tab', weeks FROM sizes
UNION ALL SELECT 'report', 'segment_tab', cells FROM sizes
UNION ALL SELECT 'report', 'forecast_tab', 6 * forecasts FROM sizes
UNION ALL SELECT 'report', 'deal_model_tab', 3 * forecasts FROM sizes"""

LOG_RESTATEMENT_UPSERT = """
WITH winners AS (
    SELECT DISTINCT ON (log_id) * FROM log_restatements
    ORDER BY log_id, restated_at DESC, restatement_id DESC),
merged AS (
    SELECT DISTINCT * EXCLUDE (logged_at), 'logged' AS origin
    FROM inventory_log ANTI JOIN winners USING (log_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (restatement_id, restated_at, is_void),
           CASE WHEN log_id IN (SELECT log_id FROM inventory_log) THEN 'restated' ELSE 'added' END
               AS origin
    FROM winners WHERE NOT is_void)
SELECT * EXCLUDE (origin),
       ((ctr_simulated > 0.35 OR imp_velocity_per_hr > 400
         OR (revenue_inr = 0 AND impressions_served > 0)) IS TRUE)::INT AS is_ivt_flag,
       origin
FROM merged"""

RFP_CHANGE_MERGE = """
WITH winners AS (
    SELECT DISTINCT ON (rfp_id) * FROM rfp_changes ORDER BY rfp_id, changed_at DESC, change_id DESC)
SELECT * EXCLUDE (booked_at), 'booked' AS origin, booked_at AS updated_at
FROM rfp_commitments ANTI JOIN winners USING (rfp_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, is_cancel),
       CASE WHEN rfp_id IN (SELECT rfp_id FROM rfp_commitments) THEN 'amended' ELSE 'added' END
           AS origin,
       changed_at AS updated_at
FROM winners WHERE NOT is_cancel"""

WEEKLY_HISTORY_REFRESH = f"""
WITH {FLAGGED_CTE}
SELECT ad_unit, week_start, {SUM_AVAILABLE} AS avail, {SUM_SERVED} AS served,
       sum(revenue_inr)::DECIMAL(28, 2) AS revenue, avg(cpm_inr) AS avg_cpm,
       {safe_divide(SUM_SERVED, SUM_AVAILABLE)} AS sell_through,
       CASE WHEN bool_and(is_early) THEN 'kept' WHEN bool_or(is_early) THEN 'revised'
            ELSE 'added' END AS refresh_state
FROM (SELECT *, logged_at < TIMESTAMPTZ '2024-11-01 00:00:00+00' AS is_early FROM valid)
GROUP BY ALL"""

REQUESTS_TO_INVENTORY_LOG = """
WITH timed AS (
    SELECT *, count(*) FILTER (is_served) OVER (
        PARTITION BY ad_unit, device_type, user_segment, date_trunc('hour', utc)) AS hourly
    FROM (SELECT DISTINCT *, make_timestamp(epoch_us(requested_at)) AS utc FROM ad_requests)),
weekly AS (
    SELECT date_trunc('week', utc)::DATE AS week_start, ad_unit, device_type, user_segment,
           count(*) AS impressions_available, count(*) FILTER (is_served) AS impressions_served,
           coalesce(sum(cpm_inr) FILTER (is_served), 0) / 1000 AS revenue_inr,
           avg(cpm_inr) FILTER (is_served) AS cpm_inr, avg(is_served::INT) AS sell_through_rate,
           avg(is_clicked::INT) FILTER (is_served) AS ctr_simulated,
           max(hourly)::DOUBLE AS imp_velocity_per_hr
    FROM timed GROUP BY ALL)
SELECT *, ((ctr_simulated > 0.35 OR imp_velocity_per_hr > 400
            OR (revenue_inr = 0 AND impressions_served > 0)) IS TRUE)::INT AS is_ivt_flag
FROM weekly"""

FORECAST_TAB_CHARGES = f"""
WITH {FLAGGED_CTE}, {DEAL_WEEKS_CTE},
weeks AS (
    SELECT (SELECT max(week_start) FROM valid) + 7 * unnest([1, 2, 3, 4, 5, 6]) AS week_start
    WHERE {_FORECASTS} = 1),
charged AS (FROM active JOIN weeks USING (week_start))
SELECT week_start, rfp_id,
       CASE WHEN flight_days IS NULL THEN 0 ELSE committed_impressions // 6 END AS weekly_charge,
       (coalesce(sum(committed_impressions) OVER (PARTITION BY week_start), 0) // 6)::BIGINT
           AS total_committed
FROM (FROM weeks, (SELECT DISTINCT rfp_id FROM charged))
LEFT JOIN charged USING (week_start, rfp_id)"""

DEAL_INVOICES = f"""
WITH {FLAGGED_CTE}, {DELIVERED_CTE},
months AS (
    SELECT rfp_id, date_trunc('month', week_start)::DATE AS month_start,
           sum(coalesce(impressions_delivered, 0))::BIGINT AS total,
           sum(coalesce(impressions_delivered, 0) * is_ivt_flag)::BIGINT AS invalid
    FROM traced WHERE is_ivt_flag IS NOT NULL GROUP BY ALL),
billed AS (
    SELECT *, (least(so_far, committed_impressions)
               - least(so_far - total + invalid, committed_impressions))::BIGINT AS billable,
           billable * (agreed_cpm_inr * 100)::HUGEINT AS millipaise
    FROM (SELECT *, sum(total - invalid) OVER (PARTITION BY rfp_id ORDER BY month_start) AS so_far
          FROM months)
    JOIN rfp_commitments USING (rfp_id))
SELECT rfp_id, month_start, total AS delivered, invalid AS invalid_impressions, billable,
       total - invalid - billable AS over_delivered,
       (((millipaise + 499 + millipaise // 1000 % 2) // 1000)::DECIMAL(28, 0) * 0.01)
           ::DECIMAL(28, 2) AS amount_inr
FROM billed"""

DEAL_VERSION_HISTORY = """
WITH versions AS (
    SELECT *, lead(valid_from) OVER in_turn AS valid_to, row_number() OVER in_turn AS place
    FROM (SELECT *, booked_at AS valid_from FROM rfp_commitments
          UNION ALL BY NAME SELECT DISTINCT *, changed_at AS valid_from FROM rfp_changes)
    WINDOW in_turn AS (PARTITION BY rfp_id ORDER BY changed_at NULLS FIRST, change_id))
SELECT rfp_id, (row_number() OVER (PARTITION BY rfp_id ORDER BY place))::INT AS version_no,
       valid_from, valid_to, valid_to IS NULL AS is_current, advertiser, target_segment,
       target_device, start_date, end_date, committed_impressions, agreed_cpm_inr, deal_type
FROM versions WHERE is_cancel IS NOT TRUE AND (valid_to > valid_from) IS NOT FALSE"""
