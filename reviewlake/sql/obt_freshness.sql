WITH {{obt}},
r AS (SELECT rv.* FROM reviews rv JOIN markets m ON m.country_merge = rv.market),
keys AS (SELECT DISTINCT market, id FROM r WHERE id IS NOT NULL),
okeys AS (SELECT DISTINCT country AS market, id FROM obt)
SELECT m.country_merge AS country,
       (SELECT max(date) FROM r WHERE r.market = m.country_merge) AS newest_review,
       (SELECT max(date) FROM obt WHERE obt.country = m.country_merge) AS newest_in_obt,
       CAST((SELECT count(*) FROM keys k WHERE k.market = m.country_merge) AS BIGINT) AS review_keys,
       CAST((SELECT count(*) FROM keys k WHERE k.market = m.country_merge
             AND NOT EXISTS (SELECT 1 FROM okeys o WHERE o.market = k.market AND o.id = k.id)) AS BIGINT) AS keys_missing
FROM markets m
