-- Fact rows whose dimension keys are NULL or missing from the dimensions built from gold.
WITH f AS (
  SELECT book_id, author, genre,
         CASE WHEN author IS NOT NULL THEN md5(author) END AS a_key,
         CASE WHEN genre IS NOT NULL THEN md5(genre) END AS g_key
  FROM gold_books
),
da AS (SELECT DISTINCT md5(coalesce(author, '_dbt_utils_surrogate_key_null_')) AS k FROM gold_books),
dg AS (SELECT DISTINCT md5(coalesce(genre, '_dbt_utils_surrogate_key_null_')) AS k FROM gold_books),
p AS (
  SELECT book_id, author, genre,
         CASE WHEN a_key IS NULL THEN 'null_author_key'
              WHEN a_key NOT IN (SELECT k FROM da) THEN 'unknown_author_key'
              WHEN g_key IS NULL THEN 'null_genre_key'
              WHEN g_key NOT IN (SELECT k FROM dg) THEN 'unknown_genre_key' END AS problem
  FROM f
)
SELECT * FROM p WHERE problem IS NOT NULL
