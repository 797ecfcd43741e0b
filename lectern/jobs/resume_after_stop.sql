-- Run dates through 2025-03-09 whose daily load must be rerun.
WITH r AS (SELECT DISTINCT * FROM load_runs),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(run_date) FROM r), DATE '2025-03-09', INTERVAL 1 DAY)) AS DATE) AS run_date),
d AS (
  SELECT run_date,
         bool_or(task = 'insert_bronze' AND state = 'success') AS ins,
         bool_or(task = 'transform_models' AND state = 'success') AS tr,
         arg_max(task, (started_at, run_id)) AS last_task,
         arg_max(state, (started_at, run_id)) AS last_state,
         count(DISTINCT run_id) AS attempts
  FROM r GROUP BY run_date
)
SELECT c.run_date,
       CASE WHEN d.run_date IS NULL THEN 'never_run' WHEN last_state = 'running' THEN 'stopped' ELSE 'failed' END AS reason,
       last_task, coalesce(attempts, 0) AS attempts
FROM cal c LEFT JOIN d USING (run_date)
WHERE NOT coalesce(ins AND tr, false)
