-- Payment rows whose order was never landed. DuckDB dialect.
SELECT payment_id, payment_order_id, payment_status, ingest_date
FROM payments p
WHERE payment_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.payment_order_id = p.payment_order_id)
