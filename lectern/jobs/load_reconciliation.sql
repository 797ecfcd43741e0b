-- Each day in the lake or logged as loaded, checked against the other.
WITH s AS (
  SELECT run_date, count(*) AS snapshot_rows, count(*) FILTER (WHERE CAST(fetched_at AS DATE) > run_date) AS late_rows
  FROM book_snapshots GROUP BY run_date
),
l AS (SELECT DISTINCT run_date, true AS logged FROM load_runs WHERE task = 'insert_bronze' AND state = 'success')
SELECT run_date, coalesce(snapshot_rows, 0) AS snapshot_rows, coalesce(logged, false) AS logged,
       coalesce(late_rows, 0) AS late_rows,
       CASE WHEN coalesce(logged, false) AND coalesce(snapshot_rows, 0) = 0 THEN 'missing_snapshot'
            WHEN coalesce(snapshot_rows, 0) > 0 AND NOT coalesce(logged, false) THEN 'unlogged' ELSE 'ok' END AS status
FROM s FULL JOIN l USING (run_date)
