-- Whether each report job runs on 2021-11-30 or is skipped for an input
-- with no row landed in its window. DuckDB dialect.
WITH needs(dag_id, table_name) AS (
  VALUES ('channel_daily_stats', 'food_orders'), ('channel_daily_stats', 'deliveries'),
         ('channel_daily_stats', 'channels'), ('payment_daily_stats', 'food_orders'),
         ('payment_daily_stats', 'payments')),
latest AS (
  SELECT dag_id, try_strptime(split_part(trim(cursor_date), '-', 1) || '-' || lpad(split_part(trim(cursor_date), '-', 2), 2, '0') || '-' || lpad(split_part(trim(cursor_date), '-', 3), 2, '0'), '%Y-%m-%d')::DATE AS start FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY run_seq DESC) AS rn
    FROM job_cursors WHERE written_at < TIMESTAMP '2021-11-30 00:00:00')
  WHERE rn = 1),
days AS (
  SELECT DISTINCT 'food_orders' AS table_name, ingest_date FROM food_orders
  UNION SELECT DISTINCT 'deliveries', ingest_date FROM deliveries
  UNION SELECT DISTINCT 'payments', ingest_date FROM payments
  UNION SELECT DISTINCT 'channels', ingest_date FROM channels),
w AS (
  SELECT n.dag_id, n.table_name, coalesce(l.start, DATE '2021-08-14') AS window_start
  FROM needs n LEFT JOIN latest l ON n.dag_id = l.dag_id),
m AS (
  SELECT w.*, EXISTS (SELECT 1 FROM days d WHERE d.table_name = w.table_name
                      AND d.ingest_date BETWEEN w.window_start AND DATE '2021-11-30') AS found
  FROM w)
SELECT dag_id, min(window_start) AS window_start, DATE '2021-11-30' AS window_end,
       coalesce(string_agg(table_name, ',' ORDER BY table_name) FILTER (WHERE NOT found), '') AS missing_tables,
       coalesce(string_agg(table_name, ',' ORDER BY table_name) FILTER (WHERE NOT found), '') = '' AS runs
FROM m GROUP BY dag_id
