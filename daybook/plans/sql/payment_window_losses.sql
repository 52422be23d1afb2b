-- Report rows the replayed daily payment runs get wrong against the full
-- recompute: keys present on one side only or with any differing
-- statistic. DuckDB dialect.
WITH food_orders_r AS (
  SELECT *, ingest_date AS run_date FROM food_orders
  WHERE ingest_date BETWEEN DATE '2021-08-14' AND DATE '2021-12-01'
  UNION ALL
  SELECT *, CAST(ingest_date + 1 AS DATE) AS run_date FROM food_orders
  WHERE CAST(ingest_date + 1 AS DATE) > DATE '2021-08-14' AND CAST(ingest_date + 1 AS DATE) <= DATE '2021-12-01'),
payments_r AS (
  SELECT *, ingest_date AS run_date FROM payments
  WHERE ingest_date BETWEEN DATE '2021-08-14' AND DATE '2021-12-01'
  UNION ALL
  SELECT *, CAST(ingest_date + 1 AS DATE) AS run_date FROM payments
  WHERE CAST(ingest_date + 1 AS DATE) > DATE '2021-08-14' AND CAST(ingest_date + 1 AS DATE) <= DATE '2021-12-01'),
opened AS (SELECT DISTINCT run_date FROM food_orders_r INTERSECT SELECT DISTINCT run_date FROM payments_r),
j AS (
  SELECT o.run_date, o.order_created_year AS year, o.order_created_month AS month, o.order_created_day AS day,
      CASE
        WHEN regexp_full_match(o.order_moment_created, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
        THEN try_strptime(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(o.order_moment_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(substr(o.order_moment_created, 1, 10), '%Y-%m-%d')::DATE
      END AS date, p.payment_method,
      CAST(round_even(CASE WHEN isnan(p.payment_amount) THEN NULL ELSE p.payment_amount END * 100, 0) AS BIGINT) AS c_payment_amount,
      CAST(round_even(CASE WHEN isnan(p.payment_fee) THEN NULL ELSE p.payment_fee END * 100, 0) AS BIGINT) AS c_payment_fee
  FROM food_orders_r o
  JOIN payments_r p ON o.run_date = p.run_date AND o.payment_order_id IS NOT DISTINCT FROM p.payment_order_id
  WHERE o.order_status = 'FINISHED' AND p.payment_status = 'PAID'
    AND o.run_date IN (SELECT run_date FROM opened)),
per_run AS (
  SELECT run_date, year, month, day, date, payment_method,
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
  GROUP BY run_date, year, month, day, date, payment_method),
replay AS (
  SELECT year, month, day, date, payment_method, payment_amount_sum, payment_amount_mean, payment_amount_median, payment_amount_min, payment_amount_max, payment_amount_std, payment_amount_var, payment_fee_sum, payment_fee_mean, payment_fee_median, payment_fee_min, payment_fee_max, payment_fee_std, payment_fee_var, run_date FROM (
    SELECT *, max(run_date) OVER (PARTITION BY year, month, day) AS last_run FROM per_run)
  WHERE run_date = last_run),
full_report AS (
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
)
SELECT coalesce(r.year, f.year) AS year, coalesce(r.month, f.month) AS month, coalesce(r.day, f.day) AS day, coalesce(r.date, f.date) AS date, coalesce(r.payment_method, f.payment_method) AS payment_method,
       r.year IS NOT NULL AS in_replay, f.year IS NOT NULL AS in_full,
       r.payment_amount_sum AS replay_sum, f.payment_amount_sum AS full_sum
FROM replay r FULL OUTER JOIN full_report f ON r.year = f.year AND r.month = f.month AND r.day = f.day AND r.date = f.date AND r.payment_method = f.payment_method
WHERE r.year IS NULL OR f.year IS NULL OR NOT (r.payment_amount_sum IS NOT DISTINCT FROM f.payment_amount_sum AND r.payment_amount_mean IS NOT DISTINCT FROM f.payment_amount_mean AND r.payment_amount_median IS NOT DISTINCT FROM f.payment_amount_median AND r.payment_amount_min IS NOT DISTINCT FROM f.payment_amount_min AND r.payment_amount_max IS NOT DISTINCT FROM f.payment_amount_max AND r.payment_amount_std IS NOT DISTINCT FROM f.payment_amount_std AND r.payment_amount_var IS NOT DISTINCT FROM f.payment_amount_var AND r.payment_fee_sum IS NOT DISTINCT FROM f.payment_fee_sum AND r.payment_fee_mean IS NOT DISTINCT FROM f.payment_fee_mean AND r.payment_fee_median IS NOT DISTINCT FROM f.payment_fee_median AND r.payment_fee_min IS NOT DISTINCT FROM f.payment_fee_min AND r.payment_fee_max IS NOT DISTINCT FROM f.payment_fee_max AND r.payment_fee_std IS NOT DISTINCT FROM f.payment_fee_std AND r.payment_fee_var IS NOT DISTINCT FROM f.payment_fee_var)
