-- Raw rows with at least one field problem, with the problems in fixed order.
WITH p AS (
  SELECT *, list_filter([
    CASE WHEN Title = 'None' THEN 'failed_extraction' END,
    CASE WHEN Title IS NULL THEN 'null_title' END,
    CASE WHEN Author IS NULL THEN 'null_author' END,
    CASE WHEN PublishDate <> 'None' AND NOT coalesce(
        regexp_full_match(PublishDate, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]+')
        AND try_strptime(PublishDate, '%B %-d, %Y') IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN NumberOfPages <> 'None' AND NOT (regexp_full_match(NumberOfPages, '-?[0-9]+') AND try_cast(NumberOfPages AS BIGINT) IS NOT NULL) THEN 'bad_pages' END,
    CASE WHEN RatingCount <> 'None' AND NOT (regexp_full_match(RatingCount, '-?[0-9]+') AND try_cast(RatingCount AS BIGINT) IS NOT NULL) THEN 'bad_rating_count' END,
    CASE WHEN ReviewCount <> 'None' AND NOT (regexp_full_match(ReviewCount, '-?[0-9]+') AND try_cast(ReviewCount AS BIGINT) IS NOT NULL) THEN 'bad_review_count' END,
    CASE WHEN AverageRating <> 'None' AND NOT regexp_full_match(AverageRating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_rating' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM book_snapshots
)
SELECT URL, run_date, fetched_at, Title, Author, Genre, NumberOfPages, PublishDate, RatingCount,
       AverageRating, ReviewCount, ISBN, problems
FROM p WHERE len(problems) > 0
