SELECT 'reviews' AS source_table, market, id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (id, market, title, review, original_title, stars, iso, version, date, deleted, has_response, product, product_id, store)) AS BIGINT) AS distinct_rows
FROM reviews WHERE id IS NOT NULL GROUP BY market, id HAVING count(*) > 1
UNION ALL
SELECT 'sentiment', market, id, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (id, market, sentiment_score, sentiment_magnitude)) AS BIGINT)
FROM sentiment WHERE id IS NOT NULL GROUP BY market, id HAVING count(*) > 1
UNION ALL
SELECT 'needs', market, id, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (id, market, payment_method, add_credit, wallet, loyalty_points, collect_points, add_money, customer_service, app_upgrade, load_money, collect_stars, app_update, password_change, password_reset)) AS BIGINT)
FROM needs WHERE id IS NOT NULL GROUP BY market, id HAVING count(*) > 1
UNION ALL
SELECT 'complaints', market, id, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (id, market, payment, login, "order", scan, reward, registration)) AS BIGINT)
FROM complaints WHERE id IS NOT NULL GROUP BY market, id HAVING count(*) > 1
