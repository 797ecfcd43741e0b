-- Each distinct raw Title or Author text with its entity-decoded form.
WITH raw AS (
  SELECT Title AS raw FROM book_snapshots WHERE Title IS NOT NULL
  UNION
  SELECT Author FROM book_snapshots WHERE Author IS NOT NULL
)
SELECT raw,
       replace(replace(replace(raw, '&apos;', ''''), '&amp;', '&'), '&quot;', '"') AS clean,
       replace(replace(replace(raw, '&apos;', ''''), '&amp;', '&'), '&quot;', '"') <> raw AS changed
FROM raw
