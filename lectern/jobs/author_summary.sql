-- Per author: books, genres, top-shelf books, total ratings, mean rating.
SELECT author, count(*) AS books, count(DISTINCT genre) AS genres, sum(CASE WHEN averagerating >= 4.5 AND ratingcount >= 100000 AND reviewcount >= 10000 THEN 1 ELSE 0 END) AS top_shelf,
       coalesce(sum(ratingcount), 0) AS total_ratings, CAST(avg(averagerating) AS DOUBLE) AS avg_rating
FROM (SELECT DISTINCT * FROM gold_books)
GROUP BY author
