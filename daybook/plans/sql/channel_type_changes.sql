-- Type changes between consecutive drops of each channel. DuckDB dialect.
WITH d AS (
  SELECT channel_id, ingest_date, max(channel_type) AS new_type
  FROM channels GROUP BY channel_id, ingest_date),
l AS (
  SELECT channel_id, ingest_date, new_type,
         lag(ingest_date) OVER (PARTITION BY channel_id ORDER BY ingest_date) AS previous_date,
         lag(new_type) OVER (PARTITION BY channel_id ORDER BY ingest_date) AS old_type
  FROM d)
SELECT channel_id, ingest_date, previous_date, old_type, new_type
FROM l
WHERE previous_date IS NOT NULL AND old_type IS DISTINCT FROM new_type
