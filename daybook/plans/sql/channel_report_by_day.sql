-- Channel report per business day and channel type, recomputed from all
-- landed rows by joining every matching (order, delivery) pair explicitly.
-- DuckDB dialect; reads views food_orders, deliveries and channels.
WITH ch AS (
  SELECT channel_id, channel_type FROM (
    SELECT channel_id, channel_type,
           row_number() OVER (PARTITION BY channel_id
                              ORDER BY ingest_date DESC, channel_type DESC NULLS LAST,
                                       channel_name DESC NULLS LAST) AS rn
    FROM channels) WHERE rn = 1),
j AS (
  SELECT o.order_created_year AS year, o.order_created_month AS month, o.order_created_day AS day,
      CASE
        WHEN regexp_full_match(o.order_moment_created, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
        THEN try_strptime(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(o.order_moment_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(substr(o.order_moment_created, 1, 10), '%Y-%m-%d')::DATE
      END AS date,
      ch.channel_type,
      CAST(round_even(CASE WHEN isnan(o.order_amount) THEN NULL ELSE o.order_amount END * 100, 0) AS BIGINT) AS c_order_amount,
      CAST(round_even(CASE WHEN isnan(o.order_delivery_fee) THEN NULL ELSE o.order_delivery_fee END * 100, 0) AS BIGINT) AS c_order_delivery_fee,
      CAST(round_even(CASE WHEN isnan(o.order_delivery_cost) THEN NULL ELSE o.order_delivery_cost END * 100, 0) AS BIGINT) AS c_order_delivery_cost,
      CAST(round_even(CASE WHEN isnan(d.delivery_distance_meters) THEN NULL ELSE d.delivery_distance_meters END * 100, 0) AS BIGINT) AS c_delivery_distance_meters
  FROM food_orders o
  JOIN ch ON o.channel_id IS NOT DISTINCT FROM ch.channel_id
  JOIN deliveries d ON o.delivery_order_id IS NOT DISTINCT FROM d.delivery_order_id
  WHERE o.order_status = 'FINISHED' AND d.delivery_status = 'DELIVERED')
SELECT year, month, day, date, channel_type,
  CAST(coalesce(sum(CAST(c_order_amount AS HUGEINT)), 0) AS DOUBLE) / 100 AS order_amount_sum,
  round_even(CAST(sum(CAST(c_order_amount AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_amount), 0), 0) / 100 AS order_amount_mean,
  round_even(median(c_order_amount), 0) / 100 AS order_amount_median,
  CAST(min(c_order_amount) AS DOUBLE) / 100 AS order_amount_min,
  CAST(max(c_order_amount) AS DOUBLE) / 100 AS order_amount_max,
  round_even(sqrt((CAST(count(c_order_amount) * sum(CAST(c_order_amount AS HUGEINT) * c_order_amount) - sum(CAST(c_order_amount AS HUGEINT)) * sum(CAST(c_order_amount AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_amount) * (count(c_order_amount) - 1), 0))), 0) / 100 AS order_amount_std,
  round_even((CAST(count(c_order_amount) * sum(CAST(c_order_amount AS HUGEINT) * c_order_amount) - sum(CAST(c_order_amount AS HUGEINT)) * sum(CAST(c_order_amount AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_amount) * (count(c_order_amount) - 1), 0)) / 100, 0) / 100 AS order_amount_var,
  CAST(coalesce(sum(CAST(c_order_delivery_fee AS HUGEINT)), 0) AS DOUBLE) / 100 AS order_delivery_fee_sum,
  round_even(CAST(sum(CAST(c_order_delivery_fee AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_delivery_fee), 0), 0) / 100 AS order_delivery_fee_mean,
  round_even(median(c_order_delivery_fee), 0) / 100 AS order_delivery_fee_median,
  CAST(min(c_order_delivery_fee) AS DOUBLE) / 100 AS order_delivery_fee_min,
  CAST(max(c_order_delivery_fee) AS DOUBLE) / 100 AS order_delivery_fee_max,
  round_even(sqrt((CAST(count(c_order_delivery_fee) * sum(CAST(c_order_delivery_fee AS HUGEINT) * c_order_delivery_fee) - sum(CAST(c_order_delivery_fee AS HUGEINT)) * sum(CAST(c_order_delivery_fee AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_delivery_fee) * (count(c_order_delivery_fee) - 1), 0))), 0) / 100 AS order_delivery_fee_std,
  round_even((CAST(count(c_order_delivery_fee) * sum(CAST(c_order_delivery_fee AS HUGEINT) * c_order_delivery_fee) - sum(CAST(c_order_delivery_fee AS HUGEINT)) * sum(CAST(c_order_delivery_fee AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_delivery_fee) * (count(c_order_delivery_fee) - 1), 0)) / 100, 0) / 100 AS order_delivery_fee_var,
  CAST(coalesce(sum(CAST(c_order_delivery_cost AS HUGEINT)), 0) AS DOUBLE) / 100 AS order_delivery_cost_sum,
  round_even(CAST(sum(CAST(c_order_delivery_cost AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_delivery_cost), 0), 0) / 100 AS order_delivery_cost_mean,
  round_even(median(c_order_delivery_cost), 0) / 100 AS order_delivery_cost_median,
  CAST(min(c_order_delivery_cost) AS DOUBLE) / 100 AS order_delivery_cost_min,
  CAST(max(c_order_delivery_cost) AS DOUBLE) / 100 AS order_delivery_cost_max,
  round_even(sqrt((CAST(count(c_order_delivery_cost) * sum(CAST(c_order_delivery_cost AS HUGEINT) * c_order_delivery_cost) - sum(CAST(c_order_delivery_cost AS HUGEINT)) * sum(CAST(c_order_delivery_cost AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_delivery_cost) * (count(c_order_delivery_cost) - 1), 0))), 0) / 100 AS order_delivery_cost_std,
  round_even((CAST(count(c_order_delivery_cost) * sum(CAST(c_order_delivery_cost AS HUGEINT) * c_order_delivery_cost) - sum(CAST(c_order_delivery_cost AS HUGEINT)) * sum(CAST(c_order_delivery_cost AS HUGEINT)) AS DOUBLE) / nullif(count(c_order_delivery_cost) * (count(c_order_delivery_cost) - 1), 0)) / 100, 0) / 100 AS order_delivery_cost_var,
  CAST(coalesce(sum(CAST(c_delivery_distance_meters AS HUGEINT)), 0) AS DOUBLE) / 100 AS delivery_distance_meters_sum,
  round_even(CAST(sum(CAST(c_delivery_distance_meters AS HUGEINT)) AS DOUBLE) / nullif(count(c_delivery_distance_meters), 0), 0) / 100 AS delivery_distance_meters_mean,
  round_even(median(c_delivery_distance_meters), 0) / 100 AS delivery_distance_meters_median,
  CAST(min(c_delivery_distance_meters) AS DOUBLE) / 100 AS delivery_distance_meters_min,
  CAST(max(c_delivery_distance_meters) AS DOUBLE) / 100 AS delivery_distance_meters_max,
  round_even(sqrt((CAST(count(c_delivery_distance_meters) * sum(CAST(c_delivery_distance_meters AS HUGEINT) * c_delivery_distance_meters) - sum(CAST(c_delivery_distance_meters AS HUGEINT)) * sum(CAST(c_delivery_distance_meters AS HUGEINT)) AS DOUBLE) / nullif(count(c_delivery_distance_meters) * (count(c_delivery_distance_meters) - 1), 0))), 0) / 100 AS delivery_distance_meters_std,
  round_even((CAST(count(c_delivery_distance_meters) * sum(CAST(c_delivery_distance_meters AS HUGEINT) * c_delivery_distance_meters) - sum(CAST(c_delivery_distance_meters AS HUGEINT)) * sum(CAST(c_delivery_distance_meters AS HUGEINT)) AS DOUBLE) / nullif(count(c_delivery_distance_meters) * (count(c_delivery_distance_meters) - 1), 0)) / 100, 0) / 100 AS delivery_distance_meters_var
FROM j
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND date IS NOT NULL AND channel_type IS NOT NULL
GROUP BY year, month, day, date, channel_type
