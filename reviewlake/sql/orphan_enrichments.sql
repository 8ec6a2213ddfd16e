WITH scores AS (
  SELECT 'sentiment' AS source_table, market, id FROM sentiment
  UNION ALL SELECT 'needs', market, id FROM needs
  UNION ALL SELECT 'complaints', market, id FROM complaints
)
SELECT source_table, market, id, CAST(count(*) AS BIGINT) AS rows
FROM scores s
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.market = s.market AND r.id = s.id)
GROUP BY source_table, market, id
