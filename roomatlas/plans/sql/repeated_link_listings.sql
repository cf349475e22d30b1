SELECT link, list_sort(list(id_apto)) AS ids, CAST(count(*) AS INTEGER) AS n
FROM listings GROUP BY link HAVING count(*) >= 2
