WITH dated AS (SELECT *, {{review_day}} AS day FROM reviews)
SELECT market, product, day, CAST(count(*) AS BIGINT) AS rows, avg(stars) AS avg_stars,
       CAST(count(*) FILTER (WHERE deleted) AS BIGINT) AS deleted_rows
FROM dated WHERE day IS NOT NULL GROUP BY market, product, day
