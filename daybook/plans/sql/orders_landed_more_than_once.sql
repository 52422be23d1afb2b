-- Orders landed more than once, with distinct versions and statuses.
-- DuckDB dialect; reads food_orders.
WITH v AS (SELECT DISTINCT * EXCLUDE (ingest_date) FROM food_orders)
SELECT o.order_id, count(*) AS landed_rows,
       (SELECT count(*) FROM v WHERE v.order_id = o.order_id) AS versions,
       count(DISTINCT o.order_status) + max(CASE WHEN o.order_status IS NULL THEN 1 ELSE 0 END) AS statuses,
       min(o.ingest_date) AS first_ingest_date, max(o.ingest_date) AS last_ingest_date
FROM food_orders o
GROUP BY o.order_id
HAVING count(*) > 1
