-- Every gold row with the top-shelf flag and its publish date's calendar attributes.
SELECT book_id, title, author, genre, publishdate, numberofpages, ratingcount, averagerating, reviewcount,
       isbn, bookurl, CASE WHEN averagerating >= 4.5 AND ratingcount >= 100000 AND reviewcount >= 10000 THEN 1 ELSE 0 END AS topshelf,
       CASE WHEN publishdate >= DATE '1500-01-01' AND publishdate <= DATE '2049-12-31' THEN year(publishdate) END AS publish_year,
       CASE WHEN publishdate >= DATE '1500-01-01' AND publishdate <= DATE '2049-12-31' THEN quarter(publishdate) END AS publish_quarter,
       CASE WHEN publishdate >= DATE '1500-01-01' AND publishdate <= DATE '2049-12-31' THEN monthname(publishdate) END AS publish_month_name,
       CASE WHEN publishdate >= DATE '1500-01-01' AND publishdate <= DATE '2049-12-31' THEN dayname(publishdate) END AS publish_day_name
FROM gold_books
