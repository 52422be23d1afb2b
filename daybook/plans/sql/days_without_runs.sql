-- Maximal runs of days without a job run, between each job's first and
-- last run. DuckDB dialect; reads job_cursors.
WITH d AS (
  SELECT DISTINCT dag_id, try_strptime(split_part(trim(cursor_date), '-', 1) || '-' || lpad(split_part(trim(cursor_date), '-', 2), 2, '0') || '-' || lpad(split_part(trim(cursor_date), '-', 3), 2, '0'), '%Y-%m-%d')::DATE AS day FROM job_cursors),
n AS (
  SELECT dag_id, day, lead(day) OVER (PARTITION BY dag_id ORDER BY day) AS next_day
  FROM d WHERE day IS NOT NULL)
SELECT dag_id, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS INTEGER) AS days
FROM n WHERE next_day - day > 1
