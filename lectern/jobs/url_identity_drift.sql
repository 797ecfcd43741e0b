-- URLs whose rows carry more than one raw (Title, Author) pair.
WITH p AS (
  SELECT URL, Title, Author, min(run_date) AS f, max(run_date) AS l
  FROM book_snapshots WHERE Title <> 'None' GROUP BY URL, Title, Author
)
SELECT URL, count(*) AS keys, list_sort(list(DISTINCT Title)) AS titles, min(f) AS first_seen, max(l) AS last_seen
FROM p GROUP BY URL HAVING count(*) > 1
