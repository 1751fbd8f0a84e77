-- Stored books sharing one exact name (NULL read as '').
SELECT coalesce(name, '') AS name, count(*) AS n_books, min(id) AS lowest_id, list_sort(list(id)) AS ids
FROM library_books
GROUP BY coalesce(name, '')
HAVING count(*) >= 2
