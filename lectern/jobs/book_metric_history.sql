-- Daily rating series per URL with the gain since the previous sighting.
WITH d AS (
  SELECT URL, run_date, max(CASE WHEN regexp_full_match(trim(RatingCount), '[+-]?[0-9]+') THEN try_cast(trim(RatingCount) AS BIGINT) END) AS ratingcount, max(CASE WHEN regexp_full_match(trim(ReviewCount), '[+-]?[0-9]+') THEN try_cast(trim(ReviewCount) AS BIGINT) END) AS reviewcount,
         max(try_cast(trim(AverageRating) AS DECIMAL(38, 9))) AS averagerating
  FROM book_snapshots WHERE Title <> 'None' GROUP BY URL, run_date
)
SELECT URL, run_date, ratingcount, reviewcount, averagerating,
       lag(run_date) OVER w AS prev_run_date, ratingcount - lag(ratingcount) OVER w AS rating_gain
FROM d WINDOW w AS (PARTITION BY URL ORDER BY run_date)
