-- Per genre, the ten best-rated books with at least 10,000 reviews.
WITH g AS (SELECT DISTINCT * FROM gold_books WHERE reviewcount >= 10000)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY averagerating DESC NULLS LAST, reviewcount DESC NULLS LAST,
         book_id NULLS LAST, title NULLS LAST, author NULLS LAST, genre NULLS LAST, numberofpages NULLS LAST,
         publishdate NULLS LAST, ratingcount NULLS LAST, averagerating NULLS LAST, reviewcount NULLS LAST,
         isbn NULLS LAST, bookurl NULLS LAST, insertdatetime NULLS LAST) AS rank,
       book_id, title, author, averagerating, reviewcount, bookurl
FROM g
QUALIFY rank <= 10
