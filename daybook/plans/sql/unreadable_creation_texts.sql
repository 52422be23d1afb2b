-- Distinct creation texts that do not read as a timestamp, with how often
-- and when they landed. DuckDB dialect; reads food_orders.
WITH t AS (SELECT o.*, CASE
        WHEN regexp_full_match(o.order_moment_created, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
        THEN try_strptime(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(o.order_moment_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(substr(o.order_moment_created, 1, 10), '%Y-%m-%d')::DATE
      END AS moment_date FROM food_orders o)
SELECT order_moment_created, count(*) AS rows, count(DISTINCT order_id) AS orders,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
FROM t
WHERE order_moment_created IS NOT NULL AND moment_date IS NULL
GROUP BY order_moment_created
