-- Orders with more than one delivered delivery row. DuckDB dialect; reads
-- deliveries and food_orders.
WITH d AS (
  SELECT delivery_order_id, count(*) AS delivered_rows, count(DISTINCT delivery_id) AS delivery_ids
  FROM deliveries
  WHERE delivery_status = 'DELIVERED' AND delivery_order_id IS NOT NULL
  GROUP BY delivery_order_id HAVING count(*) > 1),
f AS (
  SELECT delivery_order_id, count(*) AS n FROM food_orders
  WHERE order_status = 'FINISHED' GROUP BY delivery_order_id)
SELECT d.delivery_order_id, d.delivered_rows, d.delivery_ids, coalesce(f.n, 0) AS finished_orders
FROM d LEFT JOIN f ON d.delivery_order_id = f.delivery_order_id
