-- When each book URL was listed.
SELECT URL, min(run_date) AS first_seen, max(run_date) AS last_seen, count(DISTINCT run_date) AS days_listed,
       count(DISTINCT Genre) AS genres, count(*) AS listings,
       date_diff('day', max(run_date), (SELECT max(run_date) FROM book_snapshots)) AS days_since
FROM book_snapshots GROUP BY URL
