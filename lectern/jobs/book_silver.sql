-- Silver of the latest run date: survivors keyed, decoded and typed.
WITH d AS (SELECT * FROM book_snapshots WHERE run_date = (SELECT max(run_date) FROM book_snapshots) AND Title <> 'None'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Title, Author ORDER BY Genre NULLS LAST, URL NULLS LAST,
           fetched_at NULLS LAST, NumberOfPages NULLS LAST, PublishDate NULLS LAST, RatingCount NULLS LAST,
           AverageRating NULLS LAST, ReviewCount NULLS LAST, ISBN NULLS LAST) AS rn
  FROM d
)
SELECT md5(Title || '-' || coalesce(Author, '_dbt_utils_surrogate_key_null_')) AS book_id,
       replace(replace(replace(Title, '&apos;', ''''), '&amp;', '&'), '&quot;', '"') AS title,
       replace(replace(replace(Author, '&apos;', ''''), '&amp;', '&'), '&quot;', '"') AS author,
       nullif(ISBN, 'None') AS isbn,
       Genre AS genre,
       CASE WHEN regexp_full_match(PublishDate, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]+')
            THEN try_strptime(PublishDate, '%B %-d, %Y')::DATE END AS publishdate,
       CASE WHEN regexp_full_match(trim(NumberOfPages), '[+-]?[0-9]+') THEN try_cast(trim(NumberOfPages) AS BIGINT) END AS numberofpages,
       CASE WHEN regexp_full_match(trim(RatingCount), '[+-]?[0-9]+') THEN try_cast(trim(RatingCount) AS BIGINT) END AS ratingcount,
       try_cast(trim(AverageRating) AS DECIMAL(38, 9)) AS averagerating,
       CASE WHEN regexp_full_match(trim(ReviewCount), '[+-]?[0-9]+') THEN try_cast(trim(ReviewCount) AS BIGINT) END AS reviewcount,
       URL AS bookurl
FROM r WHERE rn = 1
