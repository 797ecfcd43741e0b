SELECT s.URL,
       s.run_date,
       s.fetched_at,
       CASE WHEN d.run_date IS NULL THEN s.Title ELSE d.Title END AS Title,
       CASE WHEN d.run_date IS NULL THEN s.Author ELSE d.Author END AS Author,
       s.Genre,
       CASE WHEN d.run_date IS NULL THEN s.NumberOfPages ELSE d.NumberOfPages END AS NumberOfPages,
       s.PublishDate,
       CASE WHEN d.run_date IS NULL THEN s.RatingCount ELSE d.RatingCount END AS RatingCount,
       CASE WHEN d.run_date IS NULL THEN s.AverageRating ELSE d.AverageRating END AS AverageRating,
       CASE WHEN d.run_date IS NULL THEN s.ReviewCount ELSE d.ReviewCount END AS ReviewCount,
       s.ISBN,
       d.run_date AS filled_from
FROM book_snapshots s
LEFT JOIN LATERAL (
    SELECT * FROM book_snapshots g
    WHERE s.Title = 'None' AND g.URL = s.URL AND g.run_date <= s.run_date AND g.Title <> 'None'
    ORDER BY g.run_date DESC, g.fetched_at DESC, g.Title NULLS LAST, g.Author NULLS LAST, g.NumberOfPages NULLS LAST, g.RatingCount NULLS LAST, g.AverageRating NULLS LAST, g.ReviewCount NULLS LAST
    LIMIT 1
) d ON true
