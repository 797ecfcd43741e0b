-- Per run date, rows fetched after their day and how late.
SELECT run_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(fetched_at AS DATE) > run_date) AS late,
       coalesce(max(date_diff('day', run_date, CAST(fetched_at AS DATE))) FILTER (WHERE CAST(fetched_at AS DATE) > run_date), 0) AS max_days_late,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM book_snapshots GROUP BY run_date
