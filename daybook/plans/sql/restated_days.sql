-- Business days a restating run on 2021-11-30 recomputes, per report job,
-- with the number of joined rows that contain a row landed since the job's
-- cursor. Joins every pair explicitly. DuckDB dialect.
WITH cursors AS (
  SELECT dag_id, coalesce(max_by(try_strptime(split_part(trim(cursor_date), '-', 1) || '-' || lpad(split_part(trim(cursor_date), '-', 2), 2, '0') || '-' || lpad(split_part(trim(cursor_date), '-', 3), 2, '0'), '%Y-%m-%d')::DATE, run_seq), DATE '2021-08-14') AS start
  FROM job_cursors WHERE written_at < TIMESTAMP '2021-11-30 00:00:00' GROUP BY dag_id),
c_start AS (SELECT coalesce((SELECT start FROM cursors WHERE dag_id = 'channel_daily_stats'), DATE '2021-08-14') AS s),
p_start AS (SELECT coalesce((SELECT start FROM cursors WHERE dag_id = 'payment_daily_stats'), DATE '2021-08-14') AS s),
o AS (SELECT * FROM food_orders WHERE ingest_date <= DATE '2021-11-30'),
ch AS (
  SELECT channel_id, channel_type, ingest_date FROM (
    SELECT channel_id, channel_type, ingest_date,
           row_number() OVER (PARTITION BY channel_id
                              ORDER BY ingest_date DESC, channel_type DESC NULLS LAST,
                                       channel_name DESC NULLS LAST) AS rn
    FROM channels WHERE ingest_date <= DATE '2021-11-30') WHERE rn = 1),
cj AS (
  SELECT o.order_created_year AS year, o.order_created_month AS month, o.order_created_day AS day,
      CASE
        WHEN regexp_full_match(o.order_moment_created, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
        THEN try_strptime(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(o.order_moment_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(substr(o.order_moment_created, 1, 10), '%Y-%m-%d')::DATE
      END AS date, ch.channel_type,
      (o.ingest_date >= (SELECT s FROM c_start) OR ch.ingest_date >= (SELECT s FROM c_start)
       OR d.ingest_date >= (SELECT s FROM c_start)) AS is_new
  FROM o
  JOIN ch ON o.channel_id IS NOT DISTINCT FROM ch.channel_id
  JOIN deliveries d ON o.delivery_order_id IS NOT DISTINCT FROM d.delivery_order_id
  WHERE o.order_status = 'FINISHED' AND d.delivery_status = 'DELIVERED' AND d.ingest_date <= DATE '2021-11-30'
    -- a new row of a channel without a type touches its days: the channel may have had one before
    AND (ch.channel_type IS NOT NULL OR ch.ingest_date >= (SELECT s FROM c_start))),
pj AS (
  SELECT o.order_created_year AS year, o.order_created_month AS month, o.order_created_day AS day,
      CASE
        WHEN regexp_full_match(o.order_moment_created, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
        THEN try_strptime(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(o.order_moment_created, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(o.order_moment_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime(substr(o.order_moment_created, 1, 10), '%Y-%m-%d')::DATE
      END AS date, p.payment_method,
      (o.ingest_date >= (SELECT s FROM p_start) OR p.ingest_date >= (SELECT s FROM p_start)) AS is_new
  FROM o
  JOIN payments p ON o.payment_order_id IS NOT DISTINCT FROM p.payment_order_id
  WHERE o.order_status = 'FINISHED' AND p.payment_status = 'PAID' AND p.ingest_date <= DATE '2021-11-30')
SELECT 'channel_daily_stats' AS dag_id, year, month, day, date, count(*) FILTER (WHERE is_new) AS new_rows
FROM cj
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND date IS NOT NULL
GROUP BY year, month, day, date HAVING count(*) FILTER (WHERE is_new) > 0
UNION ALL
SELECT 'payment_daily_stats', year, month, day, date, count(*) FILTER (WHERE is_new)
FROM pj
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND date IS NOT NULL AND payment_method IS NOT NULL
GROUP BY year, month, day, date HAVING count(*) FILTER (WHERE is_new) > 0
