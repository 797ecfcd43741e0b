-- Author dimension rebuilt from gold, stamped with the run after gold's last load.
SELECT md5(coalesce(author, '_dbt_utils_surrogate_key_null_')) AS author_dim_id, author,
       (SELECT CAST(CAST(max(insertdatetime) AS DATE) + INTERVAL 1 DAY + INTERVAL 15 HOUR AS TIMESTAMP) FROM gold_books) AS insertdatetime
FROM (SELECT DISTINCT author FROM gold_books)
