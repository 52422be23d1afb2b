-- Each job's current cursor from its latest run; 2021-08-14 for a job that
-- never ran. DuckDB dialect; reads job_cursors.
WITH jobs AS (
  SELECT dag_id FROM (VALUES ('ingest_csvs'), ('channel_daily_stats'), ('payment_daily_stats')) t(dag_id)
  UNION SELECT dag_id FROM job_cursors),
latest AS (
  SELECT dag_id, cursor_date, run_seq, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY run_seq DESC) AS rn FROM job_cursors)
  WHERE rn = 1)
SELECT jobs.dag_id, coalesce(try_strptime(split_part(trim(latest.cursor_date), '-', 1) || '-' || lpad(split_part(trim(latest.cursor_date), '-', 2), 2, '0') || '-' || lpad(split_part(trim(latest.cursor_date), '-', 3), 2, '0'), '%Y-%m-%d')::DATE, DATE '2021-08-14') AS cursor_date,
       latest.run_seq AS last_run_seq, latest.written_at AS last_written_at
FROM jobs LEFT JOIN latest ON jobs.dag_id = latest.dag_id
