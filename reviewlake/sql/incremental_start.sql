WITH newest AS (
  SELECT m.country_merge AS market, max(r.date) AS date
  FROM markets m LEFT JOIN reviews r ON r.market = m.country_merge AND r.date IS NOT NULL
  GROUP BY m.country_merge
)
SELECT market,
       CASE WHEN date IS NULL THEN NULL
            WHEN {{review_day}} IS NOT NULL THEN strftime({{review_day}} - INTERVAL 1 DAY, '%Y-%m-%d')
            ELSE strftime(DATE '2025-01-01' - INTERVAL 1 DAY, '%Y-%m-%d') END AS start
FROM newest
