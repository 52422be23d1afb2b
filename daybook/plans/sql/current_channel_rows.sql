-- The current row per channel and the number of days it was landed.
-- DuckDB dialect; reads channels.
SELECT channel_id, channel_name, channel_type, ingest_date, drops FROM (
  SELECT channel_id, channel_name, channel_type, ingest_date,
         count(DISTINCT ingest_date) OVER (PARTITION BY channel_id) AS drops,
         row_number() OVER (PARTITION BY channel_id
                            ORDER BY ingest_date DESC, channel_type DESC NULLS LAST,
                                     channel_name DESC NULLS LAST) AS rn
  FROM channels)
WHERE rn = 1
