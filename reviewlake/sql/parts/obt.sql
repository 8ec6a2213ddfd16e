obt AS (
  SELECT r.market AS country, r.review, r.id, r.date, r.store, r.title, r.stars, r.version,
         s.sentiment_magnitude, s.sentiment_score,
         n.payment_method, n.add_credit, n.wallet, n.loyalty_points, n.collect_points, n.add_money,
         n.customer_service, n.app_upgrade, n.load_money, n.collect_stars, n.app_update,
         n.password_change, n.password_reset,
         c.payment, c.login, c."order", c.scan, c.reward, c.registration
  FROM markets m
  JOIN reviews r ON r.market = m.country_merge
  JOIN sentiment s ON s.market = r.market AND s.id = r.id
  JOIN needs n ON n.market = r.market AND n.id = r.id
  JOIN complaints c ON c.market = r.market AND c.id = r.id
)
