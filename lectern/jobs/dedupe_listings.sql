-- One surviving listing per raw (Title, Author) on the latest run date.
WITH d AS (SELECT * FROM book_snapshots WHERE run_date = (SELECT max(run_date) FROM book_snapshots) AND Title <> 'None'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Title, Author ORDER BY Genre NULLS LAST, URL NULLS LAST,
           fetched_at NULLS LAST, NumberOfPages NULLS LAST, PublishDate NULLS LAST, RatingCount NULLS LAST,
           AverageRating NULLS LAST, ReviewCount NULLS LAST, ISBN NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY Title, Author) AS listings
  FROM d
)
SELECT URL, run_date, fetched_at, Title, Author, Genre, NumberOfPages, PublishDate, RatingCount,
       AverageRating, ReviewCount, ISBN, listings
FROM r WHERE rn = 1
