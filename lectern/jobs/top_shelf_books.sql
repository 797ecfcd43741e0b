-- Gold books meeting all three top-shelf thresholds.
SELECT DISTINCT book_id, title, author, genre, averagerating, ratingcount, reviewcount, bookurl
FROM (SELECT DISTINCT * FROM gold_books)
WHERE CASE WHEN averagerating >= 4.5 AND ratingcount >= 100000 AND reviewcount >= 10000 THEN 1 ELSE 0 END = 1
