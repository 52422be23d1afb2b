-- One row per order: its current version, its channel's current type, and the counts and sums of
-- its current delivered deliveries and paid payments. DuckDB dialect.
WITH o AS (
  SELECT * FROM food_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC,
    delivery_order_id DESC NULLS LAST,
    payment_order_id DESC NULLS LAST,
    channel_id DESC NULLS LAST,
    order_status DESC NULLS LAST,
    nullif(order_amount, 'NaN'::DOUBLE) DESC NULLS LAST,
    nullif(order_delivery_fee, 'NaN'::DOUBLE) DESC NULLS LAST,
    nullif(order_delivery_cost, 'NaN'::DOUBLE) DESC NULLS LAST,
    order_moment_created DESC NULLS LAST,
    order_created_day DESC NULLS LAST,
    order_created_month DESC NULLS LAST,
    order_created_year DESC NULLS LAST) = 1),
d AS (
  SELECT * FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY ingest_date DESC,
    delivery_order_id DESC NULLS LAST,
    driver_id DESC NULLS LAST,
    nullif(delivery_distance_meters, 'NaN'::DOUBLE) DESC NULLS LAST,
    delivery_status DESC NULLS LAST) = 1),
p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingest_date DESC,
    payment_order_id DESC NULLS LAST,
    nullif(payment_amount, 'NaN'::DOUBLE) DESC NULLS LAST,
    nullif(payment_fee, 'NaN'::DOUBLE) DESC NULLS LAST,
    payment_method DESC NULLS LAST,
    payment_status DESC NULLS LAST) = 1),
ch AS (
  SELECT * FROM channels
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY ingest_date DESC,
    channel_type DESC NULLS LAST,
    channel_name DESC NULLS LAST) = 1),
dd AS (
  SELECT delivery_order_id, count(*) AS n, coalesce(sum(nullif(delivery_distance_meters, 'NaN'::DOUBLE)), 0) AS distance
  FROM d WHERE delivery_status = 'DELIVERED' GROUP BY delivery_order_id),
pp AS (
  SELECT payment_order_id, count(*) AS n, coalesce(sum(nullif(payment_amount, 'NaN'::DOUBLE)), 0) AS amount,
    coalesce(sum(nullif(payment_fee, 'NaN'::DOUBLE)), 0) AS fee
  FROM p WHERE payment_status = 'PAID' GROUP BY payment_order_id)
SELECT o.order_id, o.order_status, o.channel_id, ch.channel_type,
  coalesce(try_strptime(order_moment_created, '%-m/%-d/%Y %-I:%M:%S %p'),
           try_strptime(order_moment_created, '%Y-%m-%d %H:%M:%S')) AS created_at,
  nullif(o.order_amount, 'NaN'::DOUBLE) AS order_amount, coalesce(dd.n, 0) AS delivered,
  round(coalesce(dd.distance, 0), 2) AS distance_meters, coalesce(pp.n, 0) AS paid,
  round(coalesce(pp.amount, 0), 2) AS paid_amount, round(coalesce(pp.fee, 0), 2) AS paid_fee
FROM o LEFT JOIN ch ON o.channel_id = ch.channel_id
LEFT JOIN dd ON o.delivery_order_id = dd.delivery_order_id
LEFT JOIN pp ON o.payment_order_id = pp.payment_order_id
