WITH status AS (
  SELECT market, id, bool_or(error IS NULL) AS any_ok FROM sentiment_staged GROUP BY market, id
)
SELECT a.id, a.market, a.error, CAST(count(*) AS BIGINT) AS attempts
FROM sentiment_staged a
JOIN status s ON s.market IS NOT DISTINCT FROM a.market AND s.id IS NOT DISTINCT FROM a.id
WHERE NOT s.any_ok AND a.error IS NOT NULL
GROUP BY a.id, a.market, a.error
