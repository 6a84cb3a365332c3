-- The six standard reports in Spark SQL, over the stored tables inventory_log and rfp_commitments.
-- The comment before each query names the folder that its result is written to. A script may use
-- the campaign's first and last day as the parameters campaign_start and campaign_end.

-- A quotient to two places, halves away from zero. Cutting it off after three places first keeps
-- the division's own rounding from pushing it over a half.
CREATE OR REPLACE TEMPORARY FUNCTION two_places(amount DECIMAL(30, 4), divisor BIGINT)
RETURNS DOUBLE
RETURN round((amount * 1000 DIV nullif(divisor, 0)) * 0.001, 2);

-- name: weekly_sell_through
FROM inventory_log
|> WHERE is_ivt_flag = 0
|> AGGREGATE sum(impressions_available) AS supply, sum(impressions_served) AS sold,
             sum(cpm_inr) AS price_sum, count(cpm_inr) AS prices, sum(revenue_inr) AS billed
   GROUP BY week_start
|> SELECT week_start, supply AS total_available, sold AS total_served,
          two_places(sold * 100BD, supply) AS sell_through_pct,
          two_places(price_sum, prices) AS avg_cpm_inr,
          bigint(round(billed)) AS total_revenue_inr
|> ORDER BY week_start;

-- name: segment_performance
FROM inventory_log
|> WHERE is_ivt_flag = 0
|> AGGREGATE sum(impressions_available) AS supply, sum(impressions_served) AS sold,
             sum(cpm_inr) AS price_sum, count(cpm_inr) AS prices, sum(revenue_inr) AS billed
   GROUP BY user_segment, device_type
|> SELECT user_segment, device_type, supply AS segment_inventory, sold AS segment_served,
          two_places(sold * 100BD, supply) AS avg_sell_through_pct,
          two_places(price_sum, prices) AS avg_cpm_inr,
          bigint(round(billed)) AS total_revenue_inr
|> ORDER BY avg_cpm_inr DESC, user_segment, device_type;

-- name: ad_unit_performance
FROM inventory_log
|> WHERE is_ivt_flag = 0
|> AGGREGATE sum(impressions_available) AS supply, sum(impressions_served) AS sold,
             sum(cpm_inr) AS price_sum, count(cpm_inr) AS prices, sum(revenue_inr) AS billed
   GROUP BY ad_unit
|> SELECT ad_unit, supply AS total_available,
          two_places(sold * 100BD, supply) AS sell_through_pct,
          two_places(price_sum, prices) AS avg_cpm_inr,
          bigint(round(billed)) AS revenue_inr
|> ORDER BY revenue_inr DESC, ad_unit;

-- name: ivt_impact
FROM inventory_log
|> AGGREGATE count(*) AS row_count, sum(impressions_served) AS sold, sum(revenue_inr) AS billed,
             sum(ctr_simulated) AS ctr_sum, count(ctr_simulated) AS ctrs
   GROUP BY is_ivt_flag
|> SELECT is_ivt_flag, row_count, sold AS impressions_affected,
          bigint(round(billed)) AS revenue_inr,
          two_places(ctr_sum * 100, ctrs) AS avg_ctr_pct;

-- name: overbooking_check
-- Both sides are summed before the join; otherwise every deal would count the supply again.
WITH demand AS (
    FROM rfp_commitments
    |> AGGREGATE sum(committed_impressions DIV 6) AS booked
       GROUP BY target_segment AS user_segment, target_device AS device_type
)
FROM inventory_log
|> WHERE is_ivt_flag = 0 AND week_start BETWEEN :campaign_start AND :campaign_end
|> AGGREGATE sum(impressions_available) AS weekly_available
   GROUP BY week_start, user_segment, device_type
|> LEFT JOIN demand USING (user_segment, device_type)
|> SELECT week_start, user_segment, device_type, weekly_available,
          coalesce(booked, 0) AS weekly_committed
|> EXTEND weekly_available - weekly_committed AS net_available
|> EXTEND CASE WHEN net_available < 0 THEN 'OVERBOOKED ⚠'
               WHEN net_available >= 0 THEN 'SAFE ✓' END AS booking_status
|> ORDER BY week_start, user_segment NULLS LAST, device_type NULLS LAST;

-- name: cpm_distribution
FROM inventory_log
|> WHERE is_ivt_flag = 0
|> AGGREGATE min(cpm_inr) AS lowest, max(cpm_inr) AS highest, count(*) AS observations,
             sum(cpm_inr) AS price_sum, count(cpm_inr) AS prices
   GROUP BY ad_unit
|> SELECT ad_unit, double(lowest) AS min_cpm, two_places(price_sum, prices) AS avg_cpm,
          double(highest) AS max_cpm, observations
|> ORDER BY avg_cpm DESC, ad_unit;
