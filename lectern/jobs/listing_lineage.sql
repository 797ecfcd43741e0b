WITH numbered AS (
    SELECT *,
           CASE WHEN Title <> 'None'
                THEN md5(Title || '-' || coalesce(Author, '_dbt_utils_surrogate_key_null_')) END AS book_id,
           row_number() OVER (PARTITION BY run_date, Title, Author
                              ORDER BY Genre, URL, fetched_at, NumberOfPages, PublishDate, RatingCount,
                                       AverageRating, ReviewCount, ISBN) AS place
    FROM book_snapshots
), days AS (
    SELECT book_id, run_date, lead(run_date) OVER (PARTITION BY book_id ORDER BY run_date) AS next_date
    FROM (SELECT DISTINCT book_id, run_date FROM numbered WHERE book_id IS NOT NULL)
)
SELECT n.URL, n.run_date, n.Genre, n.Title, n.Author, n.book_id,
       CASE WHEN n.Title = 'None' THEN 'failed' WHEN n.Title IS NULL THEN 'null_title'
            WHEN n.place > 1 THEN 'merged' WHEN d.next_date IS NOT NULL THEN 'superseded' ELSE 'current' END AS outcome,
       CASE WHEN n.place = 1 THEN d.next_date END AS replaced_on
FROM numbered n LEFT JOIN days d ON d.book_id = n.book_id AND d.run_date = n.run_date
