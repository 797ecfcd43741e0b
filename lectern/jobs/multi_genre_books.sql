-- URLs listed under several genres on one day.
SELECT run_date, URL, list_sort(list(DISTINCT Genre)) AS genres, count(DISTINCT Genre) AS n_genres
FROM book_snapshots GROUP BY run_date, URL HAVING count(DISTINCT Genre) > 1
