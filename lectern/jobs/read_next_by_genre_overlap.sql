-- For each URL, the five URLs with the most similar genre sets (Jaccard), by brute force over all pairs.
WITH g AS (SELECT DISTINCT URL, Genre FROM book_snapshots WHERE Genre IS NOT NULL),
n AS (SELECT URL, count(*) AS c FROM g GROUP BY URL),
shared AS (
  SELECT a.URL AS u, b.URL AS v, count(*) AS s
  FROM g a JOIN g b ON a.Genre = b.Genre AND a.URL <> b.URL GROUP BY 1, 2
),
sim AS (
  SELECT u, v, CAST(s AS DOUBLE) / (na.c + nb.c - s) AS similarity
  FROM shared JOIN n na ON na.URL = u JOIN n nb ON nb.URL = v
)
SELECT u AS URL, row_number() OVER (PARTITION BY u ORDER BY similarity DESC, v) AS rank, v AS other_url, similarity
FROM sim
QUALIFY rank <= 5
