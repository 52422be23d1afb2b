-- Top-level .csv inbox versions modified before 2021-12-11 and not landed
-- according to the ledger. DuckDB dialect; reads csv_drops and ingest_ledger.
SELECT drop_id, path, modification_time, length,
       regexp_extract(path, '([^/]*)\.csv$', 1) AS table_name,
       CAST(CAST(modification_time AS DATE) + INTERVAL 1 DAY AS DATE) AS ingest_date
FROM csv_drops d
WHERE regexp_full_match(path, '/lake/[^/]+/[^/]+\.csv')
  AND modification_time < TIMESTAMP '2021-12-11 00:00:00'
  AND NOT EXISTS (
    SELECT 1 FROM ingest_ledger l
    WHERE l.status IN ('LANDED', 'SUPERSEDED') AND l.path = d.path
      AND l.modification_time = d.modification_time AND l.length = d.length)
