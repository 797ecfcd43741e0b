-- Fact rows of gold: dimension keys, top-shelf flag, one stamp for the run.
SELECT book_id, title,
       CASE WHEN author IS NOT NULL THEN md5(author) END AS author_dim_id,
       CASE WHEN genre IS NOT NULL THEN md5(genre) END AS genre_dim_id,
       publishdate, numberofpages, ratingcount, averagerating, reviewcount,
       CASE WHEN averagerating >= 4.5 AND ratingcount >= 100000 AND reviewcount >= 10000 THEN 1 ELSE 0 END AS topshelf, isbn, bookurl, (SELECT CAST(CAST(max(insertdatetime) AS DATE) + INTERVAL 1 DAY + INTERVAL 15 HOUR AS TIMESTAMP) FROM gold_books) AS insertdatetime
FROM gold_books
