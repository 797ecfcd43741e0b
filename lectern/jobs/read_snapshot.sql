-- The latest run date's rows read back from the lake.
SELECT Title, Author, Genre, NumberOfPages, PublishDate, RatingCount, AverageRating, ReviewCount, ISBN, URL, run_date
FROM book_snapshots WHERE run_date = (SELECT max(run_date) FROM book_snapshots)
