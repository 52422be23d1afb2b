-- Payment report per business day and payment method, recomputed from all
-- landed rows by joining every matching (order, payment) pair explicitly.
-- DuckDB dialect; reads views food_orders and payments.
WITH j AS (
  SELECT o.order_created_year AS year, o.order_created_month AS month, o.order_created_day AS day,
      CASE
        WHEN regexp_full_match(o.order_moment_created, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
        THEN try_strptime(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(o.order_moment_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(substr(o.order_moment_created, 1, 10), '%Y-%m-%d')::DATE
      END AS date,
      p.payment_method,
      CAST(round_even(CASE WHEN isnan(p.payment_amount) THEN NULL ELSE p.payment_amount END * 100, 0) AS BIGINT) AS c_payment_amount,
      CAST(round_even(CASE WHEN isnan(p.payment_fee) THEN NULL ELSE p.payment_fee END * 100, 0) AS BIGINT) AS c_payment_fee
  FROM food_orders o
  JOIN payments p ON o.payment_order_id IS NOT DISTINCT FROM p.payment_order_id
  WHERE o.order_status = 'FINISHED' AND p.payment_status = 'PAID')
SELECT year, month, day, date, payment_method,
  CAST(coalesce(sum(CAST(c_payment_amount AS HUGEINT)), 0) AS DOUBLE) / 100 AS payment_amount_sum,
  round_even(CAST(sum(CAST(c_payment_amount AS HUGEINT)) AS DOUBLE) / nullif(count(c_payment_amount), 0), 0) / 100 AS payment_amount_mean,
  round_even(median(c_payment_amount), 0) / 100 AS payment_amount_median,
  CAST(min(c_payment_amount) AS DOUBLE) / 100 AS payment_amount_min,
  CAST(max(c_payment_amount) AS DOUBLE) / 100 AS payment_amount_max,
  round_even(sqrt((CAST(count(c_payment_amount) * sum(CAST(c_payment_amount AS HUGEINT) * c_payment_amount) - sum(CAST(c_payment_amount AS HUGEINT)) * sum(CAST(c_payment_amount AS HUGEINT)) AS DOUBLE) / nullif(count(c_payment_amount) * (count(c_payment_amount) - 1), 0))), 0) / 100 AS payment_amount_std,
  round_even((CAST(count(c_payment_amount) * sum(CAST(c_payment_amount AS HUGEINT) * c_payment_amount) - sum(CAST(c_payment_amount AS HUGEINT)) * sum(CAST(c_payment_amount AS HUGEINT)) AS DOUBLE) / nullif(count(c_payment_amount) * (count(c_payment_amount) - 1), 0)) / 100, 0) / 100 AS payment_amount_var,
  CAST(coalesce(sum(CAST(c_payment_fee AS HUGEINT)), 0) AS DOUBLE) / 100 AS payment_fee_sum,
  round_even(CAST(sum(CAST(c_payment_fee AS HUGEINT)) AS DOUBLE) / nullif(count(c_payment_fee), 0), 0) / 100 AS payment_fee_mean,
  round_even(median(c_payment_fee), 0) / 100 AS payment_fee_median,
  CAST(min(c_payment_fee) AS DOUBLE) / 100 AS payment_fee_min,
  CAST(max(c_payment_fee) AS DOUBLE) / 100 AS payment_fee_max,
  round_even(sqrt((CAST(count(c_payment_fee) * sum(CAST(c_payment_fee AS HUGEINT) * c_payment_fee) - sum(CAST(c_payment_fee AS HUGEINT)) * sum(CAST(c_payment_fee AS HUGEINT)) AS DOUBLE) / nullif(count(c_payment_fee) * (count(c_payment_fee) - 1), 0))), 0) / 100 AS payment_fee_std,
  round_even((CAST(count(c_payment_fee) * sum(CAST(c_payment_fee AS HUGEINT) * c_payment_fee) - sum(CAST(c_payment_fee AS HUGEINT)) * sum(CAST(c_payment_fee AS HUGEINT)) AS DOUBLE) / nullif(count(c_payment_fee) * (count(c_payment_fee) - 1), 0)) / 100, 0) / 100 AS payment_fee_var
FROM j
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND date IS NOT NULL AND payment_method IS NOT NULL
GROUP BY year, month, day, date, payment_method
