-- Each distinct publish-date text, parsed and flagged.
WITH t AS (SELECT PublishDate AS text, count(*) AS rows FROM book_snapshots GROUP BY PublishDate),
p AS (
  SELECT text, rows,
         CASE WHEN regexp_full_match(text, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]+')
              THEN try_strptime(text, '%B %-d, %Y')::DATE END AS d
  FROM t
)
SELECT text, d AS publishdate,
       CASE WHEN text IS NULL THEN NULL ELSE text = 'None' OR d IS NOT NULL END AS valid,
       rows
FROM p
