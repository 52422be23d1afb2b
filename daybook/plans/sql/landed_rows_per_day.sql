-- Rows and distinct ids landed per table and arrival day. DuckDB dialect.
SELECT 'food_orders' AS table_name, ingest_date, count(*) AS rows, count(DISTINCT order_id) AS distinct_ids
FROM food_orders GROUP BY ingest_date
UNION ALL
SELECT 'deliveries', ingest_date, count(*), count(DISTINCT delivery_id) FROM deliveries GROUP BY ingest_date
UNION ALL
SELECT 'payments', ingest_date, count(*), count(DISTINCT payment_id) FROM payments GROUP BY ingest_date
UNION ALL
SELECT 'channels', ingest_date, count(*), count(DISTINCT channel_id) FROM channels GROUP BY ingest_date
