-- Books and top-shelf books per genre and publication decade.
SELECT genre, CAST(floor(year(publishdate) / 10) * 10 AS BIGINT) AS decade, count(*) AS books,
       sum(CASE WHEN averagerating >= 4.5 AND ratingcount >= 100000 AND reviewcount >= 10000 THEN 1 ELSE 0 END) AS top_shelf, CAST(avg(averagerating) AS DOUBLE) AS avg_rating
FROM (SELECT DISTINCT * FROM gold_books)
GROUP BY ALL
