-- ISBNs found on more than one URL.
SELECT ISBN, count(DISTINCT URL) AS n_urls, list_sort(list(DISTINCT URL)) AS urls
FROM book_snapshots WHERE ISBN <> 'None'
GROUP BY ISBN HAVING count(DISTINCT URL) > 1
