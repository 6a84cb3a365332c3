"""DuckDB reference queries for each stream's output after all input has been processed."""

from availcast.jobs.results_sql import RFP_CHANGE_MERGE
from availcast.plans.common_sql import (
    CELL_KEYS,
    DEAL_WEEKS_CTE,
    DELIVERED_CTE,
    FLAGGED_CTE,
    sell_through_band,
    safe_divide,
    history,
    smoothing,
    status,
)

STREAM_LOG_INGEST = f"""
WITH {FLAGGED_CTE}
SELECT DISTINCT log_id, week_start, ad_unit, device_type, user_segment, impressions_available,
       impressions_served, revenue_inr, is_ivt_flag,
       CASE WHEN is_ivt_flag = 1 THEN 'invalid' ELSE 'valid' END AS destination
FROM flagged"""

STREAM_WEEKLY_SELL_THROUGH = f"""
WITH {history("ad_unit")}
SELECT ad_unit, week_start, avail AS total_available, served AS total_served,
       {safe_divide("100 * served", "avail")} AS sell_through_pct, avg_cpm AS avg_cpm_inr,
       {sell_through_band("served", "avail")} AS band
FROM history"""

STREAM_FORECAST_UPDATE = f"""
WITH RECURSIVE {smoothing("ad_unit")}
SELECT ad_unit, week_start, raw_forecast FROM forecast"""

STREAM_IVT_ALERTS = """
SELECT visitor_id, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
       count(*) AS impressions, count(*) FILTER (is_clicked) AS clicked,
       impressions > 400 AS high_velocity,
       impressions >= 10 AND 100 * clicked > 35 * impressions AS high_ctr
FROM (SELECT DISTINCT * FROM ad_requests) WHERE is_served AND visitor_id IS NOT NULL
GROUP BY visitor_id, hour_start HAVING high_velocity OR high_ctr"""

STREAM_OVERBOOKING_MONITOR = f"""
WITH {history(CELL_KEYS)}, {DEAL_WEEKS_CTE}
SELECT week_start, {CELL_KEYS}, count(*) AS active_deals, coalesce(avail, 0) AS weekly_available,
       coalesce(sum(committed_impressions // 6), 0)::BIGINT AS weekly_committed,
       weekly_available - weekly_committed AS net_available,
       {status("net_available")} AS booking_status
FROM history JOIN active USING ({CELL_KEYS}, week_start) GROUP BY week_start, {CELL_KEYS}, avail"""

STREAM_DEAL_BOOK = f"""
WITH book AS ({RFP_CHANGE_MERGE}), {DEAL_WEEKS_CTE.replace("rfp_commitments", "book")}
SELECT target_segment, target_device, week_start, count(*) AS active_deals,
       coalesce(sum(committed_impressions), 0) / 6 AS weekly_committed
FROM active WHERE target_segment IS NOT NULL AND target_device IS NOT NULL GROUP BY ALL"""

STREAM_DEAL_PACING = f"""
WITH {FLAGGED_CTE}, {DELIVERED_CTE}
SELECT rfp_id, valid_impressions, invalid_impressions, pending_impressions, due_impressions,
       CASE WHEN due_impressions IS NULL THEN 'unknown'
            WHEN valid_impressions >= committed_impressions THEN 'complete'
            WHEN valid_impressions < due_impressions THEN 'behind'
            ELSE 'on_track' END AS pace_status
FROM delivered"""
