-- Fact after upserting the latest run date into gold and rebuilding the star schema.
WITH silver AS (
  SELECT md5(Title || '-' || coalesce(Author, '_dbt_utils_surrogate_key_null_')) AS book_id,
         replace(replace(replace(Title, '&apos;', ''''), '&amp;', '&'), '&quot;', '"') AS title,
         replace(replace(replace(Author, '&apos;', ''''), '&amp;', '&'), '&quot;', '"') AS author,
         Genre AS genre,
         CASE WHEN regexp_full_match(trim(NumberOfPages), '[+-]?[0-9]+') THEN try_cast(trim(NumberOfPages) AS BIGINT) END AS numberofpages,
         CASE WHEN regexp_full_match(PublishDate, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]+')
              THEN try_strptime(PublishDate, '%B %-d, %Y')::DATE END AS publishdate,
         CASE WHEN regexp_full_match(trim(RatingCount), '[+-]?[0-9]+') THEN try_cast(trim(RatingCount) AS BIGINT) END AS ratingcount,
         try_cast(trim(AverageRating) AS DECIMAL(38, 9)) AS averagerating,
         CASE WHEN regexp_full_match(trim(ReviewCount), '[+-]?[0-9]+') THEN try_cast(trim(ReviewCount) AS BIGINT) END AS reviewcount,
         nullif(ISBN, 'None') AS isbn,
         URL AS bookurl,
         run_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, Title, Author ORDER BY Genre NULLS LAST, URL NULLS LAST,
             fetched_at NULLS LAST, NumberOfPages NULLS LAST, PublishDate NULLS LAST, RatingCount NULLS LAST,
             AverageRating NULLS LAST, ReviewCount NULLS LAST, ISBN NULLS LAST) AS rn
    FROM book_snapshots WHERE Title <> 'None' AND run_date = (SELECT max(run_date) FROM book_snapshots)
  ) r WHERE rn = 1
),
stamp AS (SELECT CAST(max(run_date) AS TIMESTAMP) + INTERVAL 15 HOUR AS ts FROM book_snapshots),
src AS (
  SELECT book_id, title, author, genre, numberofpages, publishdate, ratingcount, averagerating, reviewcount,
         isbn, bookurl, (SELECT ts FROM stamp) AS insertdatetime
  FROM silver
  WHERE (SELECT max(insertdatetime) FROM gold_books) IS NULL
     OR (SELECT ts FROM stamp) >= (SELECT max(insertdatetime) FROM gold_books)
),
gold AS (
  SELECT book_id, title, author, genre, numberofpages, publishdate, ratingcount, averagerating, reviewcount, isbn, bookurl, insertdatetime FROM gold_books WHERE book_id NOT IN (SELECT book_id FROM src)
  UNION ALL SELECT book_id, title, author, genre, numberofpages, publishdate, ratingcount, averagerating, reviewcount, isbn, bookurl, insertdatetime FROM src
)
SELECT book_id, title,
       CASE WHEN author IS NOT NULL THEN md5(author) END AS author_dim_id,
       CASE WHEN genre IS NOT NULL THEN md5(genre) END AS genre_dim_id,
       publishdate, numberofpages, ratingcount, averagerating, reviewcount,
       CASE WHEN averagerating >= 4.5 AND ratingcount >= 100000 AND reviewcount >= 10000 THEN 1 ELSE 0 END AS topshelf, isbn, bookurl, (SELECT ts FROM stamp) AS insertdatetime
FROM gold
