-- Book key of every raw (Title, Author) pair ever listed.
SELECT Title, Author,
       md5(Title || '-' || coalesce(Author, '_dbt_utils_surrogate_key_null_')) AS book_id,
       count(*) AS listings
FROM book_snapshots
WHERE Title <> 'None'
GROUP BY Title, Author
