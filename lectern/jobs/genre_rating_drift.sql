-- Per genre and ISO week, the mean listed rating and its change since the previous week.
WITH w AS (
  SELECT Genre, date_trunc('week', run_date) AS week_start, count(*) AS listings, count(DISTINCT URL) AS books,
         CAST(avg(try_cast(trim(AverageRating) AS DECIMAL(38, 9))) AS DOUBLE) AS mean_rating
  FROM book_snapshots WHERE Title <> 'None' GROUP BY 1, 2
)
SELECT Genre, CAST(week_start AS DATE) AS week_start, listings, books, mean_rating,
       CAST(lag(week_start) OVER g AS DATE) AS prev_week_start,
       mean_rating - lag(mean_rating) OVER g AS rating_change
FROM w WINDOW g AS (PARTITION BY Genre ORDER BY week_start)
