-- Inbox file versions that failed and never landed, with their attempts.
-- DuckDB dialect; reads ingest_ledger.
SELECT path, modification_time, length, max(table_name) AS table_name,
       count(*) FILTER (WHERE status = 'FAILED') AS attempts,
       min(ingest_date) FILTER (WHERE status = 'FAILED') AS first_attempt,
       max(ingest_date) FILTER (WHERE status = 'FAILED') AS last_attempt
FROM ingest_ledger
GROUP BY path, modification_time, length
HAVING count(*) FILTER (WHERE status = 'FAILED') > 0 AND count(*) FILTER (WHERE status = 'LANDED') = 0
