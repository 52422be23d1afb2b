-- Rows, extra identical copies and extra re-sent copies per landing table.
-- DISTINCT treats NULL as equal to NULL. DuckDB dialect.
SELECT 'food_orders' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_orders)) AS exact_extra,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingest_date) FROM food_orders)) AS resend_extra
FROM food_orders
UNION ALL
SELECT 'deliveries', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingest_date) FROM deliveries))
FROM deliveries
UNION ALL
SELECT 'payments', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingest_date) FROM payments))
FROM payments
UNION ALL
SELECT 'channels', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM channels)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingest_date) FROM channels))
FROM channels
