-- Extraction quality per run date.
SELECT run_date, count(*) AS rows,
       count(*) FILTER (WHERE Title = 'None') AS failed,
       count(*) FILTER (WHERE Title IS NULL) AS null_title,
       count(*) FILTER (WHERE Title IS NOT NULL AND Author IS NULL) AS null_author,
       count(*) FILTER (WHERE coalesce(Title <> 'None', true) AND coalesce(
           (NumberOfPages <> 'None' AND NOT regexp_full_match(NumberOfPages, '[+-]?[0-9]+'))
        OR (RatingCount <> 'None' AND NOT regexp_full_match(RatingCount, '[+-]?[0-9]+'))
        OR (ReviewCount <> 'None' AND NOT regexp_full_match(ReviewCount, '[+-]?[0-9]+')), false)) AS bad_numbers,
       CAST(count(*) FILTER (WHERE Title = 'None') AS DOUBLE) / count(*) AS failed_rate
FROM book_snapshots GROUP BY run_date
