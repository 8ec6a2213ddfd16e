SELECT market, product, CAST(count(*) AS BIGINT) AS rows, CAST(count(has_response) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE has_response) AS BIGINT) AS responded,
       CASE WHEN count(has_response) > 0 THEN (count(*) FILTER (WHERE has_response)) / count(has_response) END AS response_rate
FROM reviews GROUP BY market, product
