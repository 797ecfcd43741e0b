-- Bronze of the second latest day plus latest-day rows whose Title it lacks.
WITH days AS (SELECT DISTINCT run_date FROM book_snapshots ORDER BY run_date DESC LIMIT 2),
t AS (SELECT * FROM book_snapshots WHERE run_date = (SELECT min(run_date) FROM days)),
s AS (SELECT * FROM book_snapshots WHERE run_date = (SELECT max(run_date) FROM days))
SELECT Title, Author, Genre, NumberOfPages, PublishDate, RatingCount, AverageRating, ReviewCount, ISBN, URL FROM t
UNION ALL
SELECT Title, Author, Genre, NumberOfPages, PublishDate, RatingCount, AverageRating, ReviewCount, ISBN, URL FROM s
WHERE Title IS NULL OR Title NOT IN (SELECT Title FROM t WHERE Title IS NOT NULL)
