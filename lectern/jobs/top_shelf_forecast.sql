-- Days until the counts of well-rated books reach the top shelf at their average daily gain.
WITH d AS (
  SELECT URL, run_date, max(CASE WHEN regexp_full_match(trim(RatingCount), '[+-]?[0-9]+') THEN try_cast(trim(RatingCount) AS BIGINT) END) AS ratingcount,
         max(CASE WHEN regexp_full_match(trim(ReviewCount), '[+-]?[0-9]+') THEN try_cast(trim(ReviewCount) AS BIGINT) END) AS reviewcount,
         max(try_cast(trim(AverageRating) AS DECIMAL(38, 9))) AS averagerating
  FROM book_snapshots WHERE Title <> 'None' GROUP BY URL, run_date
),
k AS (SELECT * FROM d WHERE ratingcount IS NOT NULL AND reviewcount IS NOT NULL AND averagerating IS NOT NULL),
s AS (
  SELECT URL, max(run_date) AS run_date, max(run_date) - min(run_date) AS days, arg_max(averagerating, run_date) AS averagerating,
         arg_max(ratingcount, run_date) AS ratingcount, arg_max(reviewcount, run_date) AS reviewcount,
         arg_min(ratingcount, run_date) AS first_ratings, arg_min(reviewcount, run_date) AS first_reviews
  FROM k GROUP BY URL
),
n AS (
  SELECT *, CASE WHEN ratingcount >= 100000 THEN 0 WHEN ratingcount > first_ratings
                 THEN ((100000 - ratingcount) * days + ratingcount - first_ratings - 1) // (ratingcount - first_ratings) END AS a,
         CASE WHEN reviewcount >= 10000 THEN 0 WHEN reviewcount > first_reviews
              THEN ((10000 - reviewcount) * days + reviewcount - first_reviews - 1) // (reviewcount - first_reviews) END AS b
  FROM s WHERE days > 0 AND averagerating >= 4.5
)
SELECT URL, run_date, averagerating, ratingcount, reviewcount, greatest(a, b) AS days_left
FROM n WHERE a IS NOT NULL AND b IS NOT NULL AND greatest(a, b) > 0
