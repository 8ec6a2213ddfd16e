WITH labels AS (
  SELECT label FROM topic_labels WHERE topic_table = 'needs'
),
latest AS (
  SELECT market, id, label, score FROM topic_scores
  WHERE topic_table = 'needs' AND id IS NOT NULL AND score IS NOT NULL
    AND label IN (SELECT label FROM labels)
  QUALIFY row_number() OVER (PARTITION BY market, id, label ORDER BY scored_at DESC NULLS LAST, score DESC) = 1
),
pivoted AS (
SELECT id, market,
  max(score) FILTER (WHERE label = 'payment method') AS payment_method,
  max(score) FILTER (WHERE label = 'add credit') AS add_credit,
  max(score) FILTER (WHERE label = 'wallet') AS wallet,
  max(score) FILTER (WHERE label = 'loyalty points') AS loyalty_points,
  max(score) FILTER (WHERE label = 'collect points') AS collect_points,
  max(score) FILTER (WHERE label = 'add money') AS add_money,
  max(score) FILTER (WHERE label = 'customer service') AS customer_service,
  max(score) FILTER (WHERE label = 'app upgrade') AS app_upgrade,
  max(score) FILTER (WHERE label = 'load money') AS load_money,
  max(score) FILTER (WHERE label = 'collect stars') AS collect_stars,
  max(score) FILTER (WHERE label = 'app update') AS app_update,
  max(score) FILTER (WHERE label = 'password change') AS password_change,
  max(score) FILTER (WHERE label = 'password reset') AS password_reset,
  max(score) FILTER (WHERE label = 'dark mode') AS dark_mode
FROM latest
GROUP BY market, id
)
SELECT t.id, t.market,
       CASE WHEN s.id IS NULL THEN t.payment_method ELSE s.payment_method END AS payment_method,
       CASE WHEN s.id IS NULL THEN t.add_credit ELSE s.add_credit END AS add_credit,
       CASE WHEN s.id IS NULL THEN t.wallet ELSE s.wallet END AS wallet,
       CASE WHEN s.id IS NULL THEN t.loyalty_points ELSE s.loyalty_points END AS loyalty_points,
       CASE WHEN s.id IS NULL THEN t.collect_points ELSE s.collect_points END AS collect_points,
       CASE WHEN s.id IS NULL THEN t.add_money ELSE s.add_money END AS add_money,
       CASE WHEN s.id IS NULL THEN t.customer_service ELSE s.customer_service END AS customer_service,
       CASE WHEN s.id IS NULL THEN t.app_upgrade ELSE s.app_upgrade END AS app_upgrade,
       CASE WHEN s.id IS NULL THEN t.load_money ELSE s.load_money END AS load_money,
       CASE WHEN s.id IS NULL THEN t.collect_stars ELSE s.collect_stars END AS collect_stars,
       CASE WHEN s.id IS NULL THEN t.app_update ELSE s.app_update END AS app_update,
       CASE WHEN s.id IS NULL THEN t.password_change ELSE s.password_change END AS password_change,
       CASE WHEN s.id IS NULL THEN t.password_reset ELSE s.password_reset END AS password_reset,
       CASE WHEN s.id IS NULL THEN NULL ELSE s.dark_mode END AS dark_mode
FROM needs t LEFT JOIN pivoted s ON s.market = t.market AND s.id = t.id
UNION ALL
SELECT s.id, s.market, s.payment_method, s.add_credit, s.wallet, s.loyalty_points, s.collect_points, s.add_money, s.customer_service, s.app_upgrade, s.load_money, s.collect_stars, s.app_update, s.password_change, s.password_reset, s.dark_mode FROM pivoted s
WHERE NOT EXISTS (SELECT 1 FROM needs t WHERE t.market = s.market AND t.id = s.id)
