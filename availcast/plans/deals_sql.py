"""DuckDB SQL equivalents of the deal queries, using pairwise comparisons that Spark must avoid."""

from availcast.plans.common_sql import (
    CELL_KEYS,
    DEAL_WEEKS_CTE,
    FLAGGED_CTE,
    history,
    status,
)

_CLAIMS = f"""{history(CELL_KEYS)}, {DEAL_WEEKS_CTE},
claims AS (
    SELECT *, coalesce(avail, 0) AS supply
    FROM active LEFT JOIN history USING ({CELL_KEYS}, week_start)
    WHERE target_segment IS NOT NULL AND target_device IS NOT NULL
      AND committed_impressions IS NOT NULL
      AND week_start BETWEEN (SELECT min(week_start) FROM valid)
                         AND (SELECT max(week_start) FROM valid))"""

OVERBOOKING_CHECK = f"""
WITH {history(CELL_KEYS)}
SELECT *, weekly_available - weekly_committed AS net_available,
       {status("net_available")} AS booking_status
FROM (
    SELECT week_start, {CELL_KEYS}, avail AS weekly_available,
           (SELECT coalesce(sum(committed_impressions // 6), 0)::BIGINT FROM rfp_commitments
            WHERE target_segment = user_segment AND target_device = device_type) AS weekly_committed
    FROM history WHERE week_start BETWEEN DATE '2024-10-14' AND DATE '2024-11-30')
ORDER BY week_start, {CELL_KEYS}"""

DEAL_LOOKUP = """
SELECT rfp_id, booked_at IS NOT NULL AS is_booked, advertiser, committed_impressions,
       committed_impressions / 6 AS weekly_impressions
FROM (SELECT DISTINCT rfp_id FROM rfp_changes) LEFT JOIN rfp_commitments USING (rfp_id)"""

CAMPAIGN_CALENDAR = """
SELECT rfp_id, week_no,
       start_date + ((8 - isodow(start_date)) % 7 + 7 * (week_no - 1))::INT AS week_start
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS week_no FROM rfp_commitments)
WHERE start_date IS NOT NULL"""

PACE_COMMITMENTS = f"""
WITH {DEAL_WEEKS_CTE}
SELECT rfp_id, week_start, {CELL_KEYS}, flight_days,
       CASE WHEN flight_days >= 4 THEN committed_impressions / 6 ELSE 0 END AS weekly_committed,
       CASE WHEN flight_days >= 4 THEN committed_impressions
                / count(*) FILTER (flight_days >= 4) OVER (PARTITION BY rfp_id)
            ELSE 0 END AS even_committed
FROM flight_weeks"""

DEAL_FLIGHT_CONFLICTS = """
WITH usable AS (
    FROM rfp_commitments
    WHERE target_segment IS NOT NULL AND target_device IS NOT NULL AND start_date <= end_date),
days AS (
    SELECT rfp_id, count(*) OVER (PARTITION BY target_segment, target_device, day) AS running
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
          FROM usable))
SELECT own.rfp_id, count(other.rfp_id) AS rival_deals,
       coalesce(sum(other.committed_impressions), 0)::BIGINT AS rival_impressions,
       (SELECT max(running) FROM days WHERE days.rfp_id = own.rfp_id) AS peak_concurrent
FROM usable own
LEFT JOIN usable other
  ON other.target_segment = own.target_segment AND other.target_device = own.target_device
 AND other.rfp_id <> own.rfp_id
 AND other.start_date <= own.end_date AND own.start_date <= other.end_date
GROUP BY own.rfp_id"""

DEAL_DELIVERY_SHORTFALL = f"""
WITH {_CLAIMS}
SELECT rfp_id, count(*) AS weeks, sum(need) AS due_impressions,
       sum(CASE WHEN total > supply THEN need * (1 - supply / total) ELSE 0 END)
           AS shortfall_impressions,
       shortfall_impressions * agreed_cpm_inr / 1000 AS revenue_at_risk_inr
FROM (SELECT *, committed_impressions / 6 AS need,
             sum(committed_impressions) OVER (PARTITION BY {CELL_KEYS}, week_start) / 6 AS total
      FROM claims WHERE committed_impressions > 0)
GROUP BY rfp_id, agreed_cpm_inr"""

FIRST_COME_ALLOCATION = f"""
WITH {_CLAIMS}
SELECT rfp_id, week_start, row_number() OVER queue AS queue_position, requested,
       least(requested, greatest(pool - sum(requested) OVER queue + requested, 0))::BIGINT
           AS allocated
FROM (SELECT *, committed_impressions // 6 AS requested, supply * 85 // 100 AS pool FROM claims)
WINDOW queue AS (PARTITION BY {CELL_KEYS}, week_start ORDER BY booked_at, rfp_id)"""

RESTATEMENT_IMPACT = f"""
WITH winners AS (
    SELECT DISTINCT ON (log_id) * FROM log_restatements
    ORDER BY log_id, restated_at DESC, restatement_id DESC),
sides AS (
    SELECT DISTINCT *, false AS is_after FROM inventory_log
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS is_after FROM inventory_log ANTI JOIN winners USING (log_id)
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM winners WHERE NOT is_void),
{FLAGGED_CTE.replace("inventory_log", "sides")}, {DEAL_WEEKS_CTE},
sums AS (
    SELECT scope, week_start, {CELL_KEYS},
           coalesce(sum(impressions_available) FILTER (NOT is_after), 0)::BIGINT
               AS available_before,
           coalesce(sum(impressions_available) FILTER (is_after), 0)::BIGINT AS available_after,
           available_after - available_before AS available_change,
           coalesce(sum(revenue_inr) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS revenue_before,
           coalesce(sum(revenue_inr) FILTER (is_after), 0)::DECIMAL(28, 2) AS revenue_after,
           (revenue_after - revenue_before)::DECIMAL(28, 2) AS revenue_change
    FROM (SELECT *, 'cell' AS scope FROM valid
          UNION ALL BY NAME SELECT * EXCLUDE ({CELL_KEYS}), 'network' AS scope FROM valid)
    GROUP BY scope, week_start, {CELL_KEYS})
SELECT *, {status("available_before - committed")} AS status_before,
       {status("available_after - committed")} AS status_after
FROM (SELECT *, (SELECT coalesce(sum(committed_impressions // 6), 0)::BIGINT FROM active a
                 WHERE a.week_start = s.week_start
                   AND (scope = 'network'
                        OR target_segment = s.user_segment AND target_device = s.device_type))
                AS committed
      FROM sums s)"""

DEAL_MEDIA_PLAN = f"""
WITH {FLAGGED_CTE}, {DEAL_WEEKS_CTE},
slots AS (
    SELECT *, sum(capacity) OVER (PARTITION BY {CELL_KEYS} ORDER BY base_cpm_inr, ad_unit) AS filled
    FROM (SELECT ad_unit, {CELL_KEYS}, 85 * sum(coalesce(impressions_available, 0))
                 // (100 * count(DISTINCT week_start)) AS capacity
          FROM valid_cells GROUP BY ALL)
    LEFT JOIN ad_units USING (ad_unit)
    WHERE ad_unit IN (SELECT ad_unit FROM flagged GROUP BY ALL
                      HAVING 25 * sum(is_ivt_flag) <= count(*))),
claims AS (
    SELECT *, sum(need) OVER (PARTITION BY {CELL_KEYS}, week_start ORDER BY booked_at, rfp_id) AS claimed
    FROM (SELECT *, committed_impressions // 6 AS need FROM active)
    WHERE need > 0 AND week_start BETWEEN DATE '2024-12-02' AND DATE '2025-01-06')
SELECT week_start, rfp_id, ad_unit, impressions::BIGINT AS impressions
FROM (
    SELECT week_start, rfp_id, ad_unit,
           least(claimed, filled) - greatest(claimed - need, filled - capacity) AS impressions
    FROM claims JOIN slots USING ({CELL_KEYS})
    UNION ALL
    SELECT week_start, rfp_id, NULL, least(need, claimed - coalesce(total, 0))
    FROM claims LEFT JOIN (SELECT {CELL_KEYS}, max(filled) AS total FROM slots GROUP BY ALL)
    USING ({CELL_KEYS}))
WHERE impressions > 0"""
