-- The ten books with the most ratings.
WITH g AS (SELECT DISTINCT * FROM gold_books)
SELECT row_number() OVER (ORDER BY ratingcount DESC NULLS LAST, book_id, title, author, genre, numberofpages,
         publishdate, ratingcount, averagerating, reviewcount, isbn, bookurl, insertdatetime) AS rank,
       book_id, title, author, genre, CAST(ratingcount AS DECIMAL(38, 9)) AS value
FROM g
QUALIFY rank <= 10
