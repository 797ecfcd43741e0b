-- Per genre and run date, URLs listed, entered and left since the previous run date.
WITH days AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM book_snapshots)),
l AS (SELECT DISTINCT Genre, run_date, URL FROM book_snapshots),
pairs AS (SELECT DISTINCT Genre, d.run_date, d.prev FROM days d JOIN l ON l.run_date IN (d.run_date, d.prev) WHERE d.prev IS NOT NULL)
SELECT p.Genre, p.run_date, p.prev AS prev_run_date,
       (SELECT count(*) FROM l WHERE l.Genre = p.Genre AND l.run_date = p.run_date) AS listed,
       (SELECT count(*) FROM l WHERE l.Genre = p.Genre AND l.run_date = p.run_date
          AND l.URL NOT IN (SELECT URL FROM l l2 WHERE l2.Genre = p.Genre AND l2.run_date = p.prev)) AS entered,
       (SELECT count(*) FROM l WHERE l.Genre = p.Genre AND l.run_date = p.prev
          AND l.URL NOT IN (SELECT URL FROM l l2 WHERE l2.Genre = p.Genre AND l2.run_date = p.run_date)) AS "left"
FROM pairs p
