WITH {{obt}},
pairs AS (
SELECT country, 'add_credit' AS label_a, 'add_money' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "add_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'app_update' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "app_update" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'app_upgrade' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "app_upgrade" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'collect_points' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "collect_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'collect_stars' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "collect_stars" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'customer_service' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "customer_service" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'load_money' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "load_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_credit' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "add_credit" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'app_update' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "app_update" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'app_upgrade' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "app_upgrade" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'collect_points' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "collect_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'collect_stars' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "collect_stars" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'customer_service' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "customer_service" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'load_money' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "load_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'add_money' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "add_money" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'app_upgrade' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "app_upgrade" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'collect_points' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "collect_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'collect_stars' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "collect_stars" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'customer_service' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "customer_service" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'load_money' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "load_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_update' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "app_update" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'collect_points' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "collect_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'collect_stars' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "collect_stars" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'customer_service' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "customer_service" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'load_money' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "load_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'app_upgrade' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "app_upgrade" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'collect_stars' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "collect_stars" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'customer_service' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "customer_service" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'load_money' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "load_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_points' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "collect_points" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'customer_service' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "customer_service" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'load_money' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "load_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'collect_stars' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "collect_stars" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'load_money' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "load_money" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'customer_service' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "customer_service" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'login' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "login" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'load_money' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "load_money" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'loyalty_points' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "loyalty_points" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'login' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "login" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'order' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "order" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'loyalty_points' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "loyalty_points" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'password_change' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "password_change" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'order' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "order" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_change' AS label_a, 'password_reset' AS label_b, CAST(count(*) FILTER (WHERE "password_change" >= 0.5 AND "password_reset" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_change' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "password_change" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_change' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "password_change" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_change' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "password_change" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_change' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "password_change" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_change' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "password_change" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_change' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "password_change" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_reset' AS label_a, 'payment' AS label_b, CAST(count(*) FILTER (WHERE "password_reset" >= 0.5 AND "payment" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_reset' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "password_reset" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_reset' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "password_reset" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_reset' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "password_reset" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_reset' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "password_reset" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'password_reset' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "password_reset" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment' AS label_a, 'payment_method' AS label_b, CAST(count(*) FILTER (WHERE "payment" >= 0.5 AND "payment_method" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "payment" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "payment" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "payment" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "payment" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment_method' AS label_a, 'registration' AS label_b, CAST(count(*) FILTER (WHERE "payment_method" >= 0.5 AND "registration" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment_method' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "payment_method" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment_method' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "payment_method" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'payment_method' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "payment_method" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'registration' AS label_a, 'reward' AS label_b, CAST(count(*) FILTER (WHERE "registration" >= 0.5 AND "reward" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'registration' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "registration" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'registration' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "registration" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'reward' AS label_a, 'scan' AS label_b, CAST(count(*) FILTER (WHERE "reward" >= 0.5 AND "scan" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'reward' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "reward" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
UNION ALL
SELECT country, 'scan' AS label_a, 'wallet' AS label_b, CAST(count(*) FILTER (WHERE "scan" >= 0.5 AND "wallet" >= 0.5) AS BIGINT) AS "both" FROM obt GROUP BY country
)
SELECT * FROM pairs WHERE "both" >= 1
