SELECT market, product, stars, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS review_ids
FROM reviews GROUP BY market, product, stars
