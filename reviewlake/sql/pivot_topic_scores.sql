WITH labels AS (
  SELECT label FROM topic_labels WHERE topic_table = 'needs'
),
latest AS (
  SELECT market, id, label, score FROM topic_scores
  WHERE topic_table = 'needs' AND id IS NOT NULL AND score IS NOT NULL
    AND label IN (SELECT label FROM labels)
  QUALIFY row_number() OVER (PARTITION BY market, id, label ORDER BY scored_at DESC NULLS LAST, score DESC) = 1
)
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
