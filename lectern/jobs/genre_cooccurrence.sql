-- Distinct URLs listed under both genres of a pair on one same day.
WITH l AS (SELECT DISTINCT run_date, URL, Genre FROM book_snapshots)
SELECT a.Genre AS genre_a, b.Genre AS genre_b, count(DISTINCT a.URL) AS books
FROM l a JOIN l b ON a.run_date = b.run_date AND a.URL = b.URL AND a.Genre < b.Genre
GROUP BY 1, 2
