WITH {{obt}},
dated AS (SELECT *, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week
  FROM (SELECT *, {{review_day}} AS d FROM obt) WHERE d IS NOT NULL)
SELECT country, iso_year, iso_week, 'payment_method' AS label, CAST(count("payment_method") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "payment_method" >= 0.5) AS BIGINT) AS mentions, avg("payment_method") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'add_credit' AS label, CAST(count("add_credit") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5) AS BIGINT) AS mentions, avg("add_credit") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'wallet' AS label, CAST(count("wallet") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "wallet" >= 0.5) AS BIGINT) AS mentions, avg("wallet") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'loyalty_points' AS label, CAST(count("loyalty_points") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5) AS BIGINT) AS mentions, avg("loyalty_points") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'collect_points' AS label, CAST(count("collect_points") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5) AS BIGINT) AS mentions, avg("collect_points") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'add_money' AS label, CAST(count("add_money") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "add_money" >= 0.5) AS BIGINT) AS mentions, avg("add_money") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'customer_service' AS label, CAST(count("customer_service") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5) AS BIGINT) AS mentions, avg("customer_service") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'app_upgrade' AS label, CAST(count("app_upgrade") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5) AS BIGINT) AS mentions, avg("app_upgrade") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'load_money' AS label, CAST(count("load_money") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "load_money" >= 0.5) AS BIGINT) AS mentions, avg("load_money") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'collect_stars' AS label, CAST(count("collect_stars") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5) AS BIGINT) AS mentions, avg("collect_stars") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'app_update' AS label, CAST(count("app_update") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "app_update" >= 0.5) AS BIGINT) AS mentions, avg("app_update") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'password_change' AS label, CAST(count("password_change") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "password_change" >= 0.5) AS BIGINT) AS mentions, avg("password_change") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'password_reset' AS label, CAST(count("password_reset") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "password_reset" >= 0.5) AS BIGINT) AS mentions, avg("password_reset") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'payment' AS label, CAST(count("payment") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "payment" >= 0.5) AS BIGINT) AS mentions, avg("payment") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'login' AS label, CAST(count("login") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "login" >= 0.5) AS BIGINT) AS mentions, avg("login") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'order' AS label, CAST(count("order") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "order" >= 0.5) AS BIGINT) AS mentions, avg("order") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'scan' AS label, CAST(count("scan") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "scan" >= 0.5) AS BIGINT) AS mentions, avg("scan") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'reward' AS label, CAST(count("reward") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "reward" >= 0.5) AS BIGINT) AS mentions, avg("reward") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
UNION ALL
SELECT country, iso_year, iso_week, 'registration' AS label, CAST(count("registration") AS BIGINT) AS scored, CAST(count(*) FILTER (WHERE "registration" >= 0.5) AS BIGINT) AS mentions, avg("registration") AS mean_score FROM dated GROUP BY country, iso_year, iso_week
