-- Orders whose channel no landed channel list names; NULL is one group.
-- DuckDB dialect; reads food_orders and channels.
SELECT channel_id, count(*) AS rows, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE order_status = 'FINISHED') AS finished_rows,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
FROM food_orders o
WHERE channel_id IS NULL OR channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY channel_id
