WITH {{obt}},
dated AS (SELECT country, sentiment_score, {{review_day}} AS day FROM obt),
rows AS (SELECT * FROM dated WHERE day IS NOT NULL AND sentiment_score IS NOT NULL),
days AS (SELECT DISTINCT country, day FROM rows)
SELECT d.country, d.day, CAST(count(*) AS BIGINT) AS rows_7d, avg(r.sentiment_score) AS avg_score_7d
FROM days d JOIN rows r ON r.country = d.country AND r.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.country, d.day
