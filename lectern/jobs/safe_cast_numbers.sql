-- Each distinct number text read as BIGINT and as DECIMAL(38,9).
WITH t AS (
  SELECT NumberOfPages AS text FROM book_snapshots UNION SELECT RatingCount FROM book_snapshots
  UNION SELECT ReviewCount FROM book_snapshots UNION SELECT AverageRating FROM book_snapshots
)
SELECT text,
       CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+') THEN try_cast(trim(text) AS BIGINT) END AS as_bigint,
       try_cast(trim(text) AS DECIMAL(38, 9)) AS as_decimal
FROM t WHERE text IS NOT NULL
