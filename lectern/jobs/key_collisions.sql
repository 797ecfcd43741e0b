-- Silver keys occurring more than once on a run date.
WITH pairs AS (SELECT DISTINCT run_date, Title, Author FROM book_snapshots WHERE Title <> 'None')
SELECT run_date, md5(Title || '-' || coalesce(Author, '_dbt_utils_surrogate_key_null_')) AS book_id,
       count(*) AS n_records
FROM pairs GROUP BY 1, 2 HAVING count(*) > 1
