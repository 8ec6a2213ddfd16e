WITH {{counted_pages}}, {{fetched_records}}
SELECT r.market, r.id, CAST(count(*) AS BIGINT) AS stored_rows,
       CAST(count(*) FILTER (WHERE r.review IS DISTINCT FROM w.review) AS BIGINT) AS changed_rows
FROM reviews r JOIN winners w ON w.market = r.market AND w.id = r.id
WHERE EXISTS (SELECT 1 FROM sentiment s WHERE s.market = r.market AND s.id = r.id)
GROUP BY r.market, r.id
HAVING count(*) FILTER (WHERE r.review IS DISTINCT FROM w.review) >= 1
