-- Per arrival day: rows, rows without a business day, late and future rows
-- and the greatest lag in days. DuckDB dialect; reads food_orders.
WITH t AS (
  SELECT ingest_date,
         CASE WHEN order_created_year IS NOT NULL AND order_created_month IS NOT NULL AND order_created_day IS NOT NULL
              THEN try_strptime(order_created_year || '-' || lpad(order_created_month::VARCHAR, 2, '0') || '-' ||
                                lpad(order_created_day::VARCHAR, 2, '0'), '%Y-%m-%d')::DATE END AS bday
  FROM food_orders)
SELECT ingest_date, count(*) AS landed_rows,
       count(*) FILTER (WHERE bday IS NULL) AS no_day_rows,
       count(*) FILTER (WHERE ingest_date - bday > 1) AS late_rows,
       count(*) FILTER (WHERE ingest_date - bday < 0) AS future_rows,
       CAST(max(ingest_date - bday) AS INTEGER) AS max_lag_days
FROM t GROUP BY ingest_date
