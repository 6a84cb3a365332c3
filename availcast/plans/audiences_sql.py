"""DuckDB SQL reference implementations of the audience queries, with exact visitor counts."""

from availcast.plans.common_sql import (
    SUM_AVAILABLE,
    CELL_KEYS,
    FLAGGED_CTE,
    rounded_mean,
)

SEGMENTS = f"""{FLAGGED_CTE},
segments AS (
    SELECT {CELL_KEYS}, {SUM_AVAILABLE} AS total_avail,
           {rounded_mean("sell_through_rate * 100")} AS avg_str_pct,
           {rounded_mean("cpm_inr")} AS avg_cpm
    FROM valid GROUP BY ALL)"""

SEGMENT_TARGETING_REPORT = f"""
WITH {SEGMENTS}
SELECT * EXCLUDE (ids),
       (total_avail::HUGEINT * round(avg_str_pct * 100)::BIGINT * round(avg_cpm * 100)::BIGINT
           // 1000000000)::BIGINT AS estimated_revenue_inr,
       coalesce('✓ ' || ids, '—') AS rfp_match,
       CASE WHEN ids IS NOT NULL THEN 'targeted' WHEN avg_str_pct >= 78 THEN 'high'
            ELSE 'normal' END AS highlight
FROM (
    SELECT *, (SELECT string_agg(rfp_id, ', ' ORDER BY rfp_id) FROM rfp_commitments
               WHERE target_segment = user_segment AND target_device = device_type) AS ids
    FROM segments)"""

TOP_SEGMENTS = f"""
WITH {SEGMENTS}
SELECT row_number() OVER (ORDER BY avg_cpm DESC, {CELL_KEYS})::INT AS cpm_rank, *
FROM segments QUALIFY cpm_rank <= 10"""

TOP_SEGMENTS_PER_UNIT = f"""
WITH {FLAGGED_CTE}
SELECT ad_unit,
       row_number() OVER (PARTITION BY ad_unit ORDER BY avg_cpm DESC, {CELL_KEYS})::INT AS cpm_rank,
       {CELL_KEYS}, total_avail, avg_cpm
FROM (SELECT ad_unit, {CELL_KEYS}, {SUM_AVAILABLE} AS total_avail, {rounded_mean("cpm_inr")} AS avg_cpm
      FROM valid GROUP BY ALL)
QUALIFY cpm_rank <= 10"""

CPM_HEATMAP = f"""
WITH {SEGMENTS}
SELECT * FROM (
    PIVOT segments ON device_type IN ('mobile', 'desktop', 'tablet', 'tv')
    USING max(avg_cpm) GROUP BY user_segment)
WHERE user_segment IS NOT NULL AND coalesce(mobile, desktop, tablet, tv) IS NOT NULL"""


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers exactly and rounds half to even."""
    n = f"abs({numerator})"
    d = f"nullif({denominator}, 0)"
    should_round_up = f"2 * ({n} % {d}) + {n} // {d} % 2 > {d}"
    return f"(sign({numerator}) * ({n} // {d} + ({should_round_up})::INT))::BIGINT"


REPORT_LABELS = f"""
WITH {FLAGGED_CTE},
weeks AS (
    SELECT {CELL_KEYS}, week_start, sum(coalesce(impressions_available, 0)) AS supply,
           sum(coalesce(impressions_served, 0)) AS sold,
           (sum(coalesce(revenue_inr, 0)) * 100)::HUGEINT AS paise
    FROM valid_cells GROUP BY ALL)
SELECT {CELL_KEYS}, week_start,
       array_to_string([upper(word[1]) || lower(word[2:])
                        FOR word IN string_split(replace(user_segment, '_', ' '), ' ')], ' ')
           AS segment_label,
       upper(device_type[1]) || lower(device_type[2:]) AS device_label,
       strftime(week_start, '%b %d') AS week_label,
       {_divide_half_even("supply", "100000")} * 0.1 || 'M' AS supply_label,
       format('{{:,}}', sold::BIGINT) AS served_label,
       format('₹{{:,}}', {_divide_half_even("paise", "100")}) AS revenue_label,
       '₹' || {_divide_half_even("paise", "1000000")} * 0.1 || 'L' AS lakh_label,
       {_divide_half_even("1000 * sold", "supply")} * 0.1 || '%' AS sell_through_label,
       replace('+' || {_divide_half_even("1000 * sold - 780 * supply", "supply")} * 0.1 || '%', '+-', '-')
           AS target_gap_label
FROM weeks"""

RFP_TARGETING_VALIDATION = f"""
WITH {FLAGGED_CTE},
cells AS (
    SELECT {CELL_KEYS}, count(DISTINCT week_start) AS weeks_seen,
           sum(coalesce(impressions_available, 0))::BIGINT AS cell_available
    FROM valid_cells GROUP BY ALL)
SELECT rfp_id,
       CASE WHEN target_segment IS NULL OR target_device IS NULL THEN 'incomplete'
            WHEN weeks_seen IS NOT NULL THEN 'ok'
            WHEN EXISTS (FROM cells c
                         WHERE lower(trim(c.user_segment, ' ')) = lower(trim(target_segment, ' '))
                           AND lower(trim(c.device_type, ' ')) = lower(trim(target_device, ' ')))
                THEN 'misspelt'
            WHEN target_segment IN (SELECT user_segment FROM cells) THEN 'device_missing'
            ELSE 'unknown_segment' END AS verdict,
       weeks_seen, cell_available, cell_available / weeks_seen AS avg_weekly_available
FROM rfp_commitments
LEFT JOIN cells ON user_segment = target_segment AND device_type = target_device"""

EXACT_MONTHLY_VISITORS = """
WITH seen AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month_start, *
    FROM ad_requests WHERE visitor_id IS NOT NULL)
SELECT month_start, 'segment' AS scope, user_segment, count(DISTINCT visitor_id) AS visitors
FROM seen GROUP BY ALL
UNION ALL
SELECT month_start, 'all', NULL, count(DISTINCT visitor_id) FROM seen GROUP BY month_start"""

EXACT_DEAL_REACH = """
SELECT rfp_id, count(DISTINCT day) AS traced_days, count(DISTINCT visitor_id) AS reach
FROM rfp_commitments
LEFT JOIN (SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS day
           FROM ad_requests WHERE visitor_id IS NOT NULL)
  ON user_segment = target_segment AND device_type = target_device
 AND day BETWEEN start_date AND end_date
GROUP BY ALL"""

AUDIENCE_OVERLAP = """
WITH audiences AS (
    SELECT user_segment, list(DISTINCT visitor_id) AS visitors FROM ad_requests
    WHERE user_segment IS NOT NULL AND visitor_id IS NOT NULL GROUP BY ALL)
SELECT a.user_segment AS segment_a, b.user_segment AS segment_b,
       len(a.visitors) AS visitors_a, len(b.visitors) AS visitors_b,
       len(list_intersect(a.visitors, b.visitors)) AS shared_visitors,
       len(list_distinct(a.visitors || b.visitors)) AS combined_reach,
       100 * shared_visitors / combined_reach AS overlap_pct
FROM audiences a
JOIN audiences b ON a.user_segment < b.user_segment AND list_has_any(a.visitors, b.visitors)"""
