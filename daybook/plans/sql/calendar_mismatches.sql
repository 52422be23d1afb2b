-- Order rows whose calendar parts disagree with the day their creation
-- text names. DuckDB dialect; reads food_orders.
WITH t AS (SELECT o.*, CASE
        WHEN regexp_full_match(o.order_moment_created, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
        THEN try_strptime(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(o.order_moment_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(substr(o.order_moment_created, 1, 10), '%Y-%m-%d')::DATE
      END AS moment_date FROM food_orders o)
SELECT order_id, ingest_date, moment_date, order_created_year, order_created_month, order_created_day
FROM t
WHERE moment_date IS NOT NULL
  AND order_created_year IS NOT NULL AND order_created_month IS NOT NULL AND order_created_day IS NOT NULL
  AND (year(moment_date) <> order_created_year OR month(moment_date) <> order_created_month
       OR day(moment_date) <> order_created_day)
