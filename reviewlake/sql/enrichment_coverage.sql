WITH keys AS (
  SELECT DISTINCT r.market, r.id FROM reviews r JOIN markets m ON m.country_merge = r.market WHERE r.id IS NOT NULL
),
flagged AS (
  SELECT k.market,
         EXISTS (SELECT 1 FROM sentiment s WHERE s.market = k.market AND s.id = k.id) AS hs,
         EXISTS (SELECT 1 FROM needs n WHERE n.market = k.market AND n.id = k.id) AS hn,
         EXISTS (SELECT 1 FROM complaints c WHERE c.market = k.market AND c.id = k.id) AS hc
  FROM keys k
)
SELECT m.country_merge AS country,
       CAST(count(f.market) AS BIGINT) AS review_keys,
       CAST(count(*) FILTER (WHERE f.hs) AS BIGINT) AS with_sentiment,
       CAST(count(*) FILTER (WHERE f.hn) AS BIGINT) AS with_needs,
       CAST(count(*) FILTER (WHERE f.hc) AS BIGINT) AS with_complaints,
       CAST(count(*) FILTER (WHERE f.hs AND f.hn AND f.hc) AS BIGINT) AS with_all
FROM markets m LEFT JOIN flagged f ON f.market = m.country_merge
GROUP BY m.country_merge
