WITH source AS (
  SELECT id, market, sentiment_score, sentiment_magnitude FROM sentiment_staged
  WHERE error IS NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, id
    ORDER BY scored_at DESC NULLS LAST, sentiment_score DESC NULLS LAST, sentiment_magnitude DESC NULLS LAST) = 1
)
SELECT t.id, t.market,
       CASE WHEN s.id IS NULL THEN t.sentiment_score ELSE s.sentiment_score END AS sentiment_score,
       CASE WHEN s.id IS NULL THEN t.sentiment_magnitude ELSE s.sentiment_magnitude END AS sentiment_magnitude
FROM sentiment t LEFT JOIN source s ON s.market = t.market AND s.id = t.id
UNION ALL
SELECT s.id, s.market, s.sentiment_score, s.sentiment_magnitude FROM source s
WHERE NOT EXISTS (SELECT 1 FROM sentiment t WHERE t.market = s.market AND t.id = s.id)
