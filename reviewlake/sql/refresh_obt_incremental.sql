WITH source AS (
  SELECT id, market, sentiment_score, sentiment_magnitude FROM sentiment_staged
  WHERE error IS NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, id
    ORDER BY scored_at DESC NULLS LAST, sentiment_score DESC NULLS LAST, sentiment_magnitude DESC NULLS LAST) = 1
),
upserted AS (
  SELECT t.id, t.market,
         CASE WHEN s.id IS NULL THEN t.sentiment_score ELSE s.sentiment_score END AS sentiment_score,
         CASE WHEN s.id IS NULL THEN t.sentiment_magnitude ELSE s.sentiment_magnitude END AS sentiment_magnitude
  FROM sentiment t LEFT JOIN source s ON s.market = t.market AND s.id = t.id
  UNION ALL
  SELECT s.id, s.market, s.sentiment_score, s.sentiment_magnitude FROM source s
  WHERE NOT EXISTS (SELECT 1 FROM sentiment t WHERE t.market = s.market AND t.id = s.id)
)
SELECT r.market AS country, r.review, r.id, r.date, r.store, r.title, r.stars, r.version,
       s.sentiment_magnitude, s.sentiment_score,
       n.payment_method, n.add_credit, n.wallet, n.loyalty_points, n.collect_points, n.add_money,
       n.customer_service, n.app_upgrade, n.load_money, n.collect_stars, n.app_update,
       n.password_change, n.password_reset,
       c.payment, c.login, c."order", c.scan, c.reward, c.registration
FROM markets m
JOIN reviews r ON r.market = m.country_merge
JOIN upserted s ON s.market = r.market AND s.id = r.id
JOIN needs n ON n.market = r.market AND n.id = r.id
JOIN complaints c ON c.market = r.market AND c.id = r.id
