SELECT r.* FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM sentiment s WHERE s.market = r.market AND s.id = r.id)
