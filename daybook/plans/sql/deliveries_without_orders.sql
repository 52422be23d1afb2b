-- Delivery rows whose order was never landed. DuckDB dialect.
SELECT delivery_id, delivery_order_id, delivery_status, ingest_date
FROM deliveries d
WHERE delivery_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.delivery_order_id = d.delivery_order_id)
