-- One fetch per (url, run_date): the latest, with the number of fetches.
SELECT url, run_date, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       arg_max(http_status, (fetched_at, page_id)) AS http_status, count(*) AS fetches
FROM crawl_pages GROUP BY url, run_date
