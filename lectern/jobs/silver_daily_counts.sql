-- Per run date, how raw listings shrink on their way to silver.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, Title, Author ORDER BY Genre NULLS LAST, URL NULLS LAST,
           fetched_at NULLS LAST, NumberOfPages NULLS LAST, PublishDate NULLS LAST, RatingCount NULLS LAST,
           AverageRating NULLS LAST, ReviewCount NULLS LAST, ISBN NULLS LAST) AS rn,
         count(DISTINCT Genre) OVER (PARTITION BY run_date, Title, Author) AS genres
  FROM book_snapshots WHERE Title <> 'None'
),
s AS (
  SELECT run_date, count(*) AS silver_rows,
         count(*) FILTER (WHERE genres > 1) AS multi_genre_books,
         count(*) FILTER (WHERE NOT (PublishDate = 'None' OR (
             regexp_full_match(PublishDate, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]+')
             AND try_strptime(PublishDate, '%B %-d, %Y') IS NOT NULL)) OR PublishDate IS NULL) AS bad_dates
  FROM r WHERE rn = 1 GROUP BY run_date
),
b AS (
  SELECT run_date, count(*) AS bronze_rows,
         count(*) FILTER (WHERE Title = 'None') AS failed_rows,
         count(*) FILTER (WHERE Title IS NULL) AS null_title_rows
  FROM book_snapshots GROUP BY run_date
)
SELECT b.run_date, bronze_rows, failed_rows, null_title_rows, coalesce(silver_rows, 0) AS silver_rows,
       coalesce(multi_genre_books, 0) AS multi_genre_books, coalesce(bad_dates, 0) AS bad_dates
FROM b LEFT JOIN s USING (run_date)
