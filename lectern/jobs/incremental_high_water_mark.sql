-- Gold's newest stamp, whether the next run's load applies, rows at the mark.
WITH m AS (SELECT max(insertdatetime) AS mark FROM gold_books), t AS (SELECT (SELECT CAST(CAST(max(insertdatetime) AS DATE) + INTERVAL 1 DAY + INTERVAL 15 HOUR AS TIMESTAMP) FROM gold_books) AS run_ts)
SELECT mark, run_ts, mark IS NULL OR run_ts >= mark AS passes,
       (SELECT count(*) FROM gold_books WHERE insertdatetime = mark) AS rows_at_mark
FROM m, t
