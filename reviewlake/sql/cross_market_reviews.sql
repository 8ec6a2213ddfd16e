SELECT id, list_sort(list(DISTINCT market)) AS markets, CAST(count(DISTINCT market) AS BIGINT) AS n_markets
FROM reviews WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT market) >= 2
