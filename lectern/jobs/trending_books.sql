-- Per genre, the ten URLs whose rating counts grew most over the last seven days.
WITH w AS (
  SELECT * FROM book_snapshots
  WHERE run_date BETWEEN (SELECT max(run_date) FROM book_snapshots) - INTERVAL 6 DAY AND (SELECT max(run_date) FROM book_snapshots)
),
d AS (
  SELECT URL, run_date, max(CASE WHEN regexp_full_match(trim(RatingCount), '[+-]?[0-9]+') THEN try_cast(trim(RatingCount) AS BIGINT) END) AS ratingcount FROM w WHERE Title <> 'None' GROUP BY URL, run_date
),
u AS (
  SELECT URL, min(run_date) AS first_day, max(run_date) AS last_day,
         arg_min(ratingcount, run_date) AS c0, arg_max(ratingcount, run_date) AS c1
  FROM d GROUP BY URL
),
g AS (SELECT DISTINCT URL, Genre FROM w)
SELECT Genre AS genre, row_number() OVER (PARTITION BY Genre ORDER BY c1 - c0 DESC, URL) AS rank,
       URL, c1 - c0 AS gain, first_day, last_day
FROM u JOIN g USING (URL)
WHERE first_day < last_day AND c0 IS NOT NULL AND c1 IS NOT NULL
QUALIFY rank <= 10
