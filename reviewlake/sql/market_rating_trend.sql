WITH dated AS (SELECT market, stars, {{review_day}} AS day FROM reviews),
months AS (
  SELECT market, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows, avg(stars) AS avg_stars,
         count(*) FILTER (stars = 1) / count(*) AS one_star_share
  FROM dated WHERE day IS NOT NULL AND stars IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.avg_stars - p.avg_stars AS avg_stars_change, m.one_star_share - p.one_star_share AS one_star_share_change
FROM months m LEFT JOIN months p ON p.market = m.market AND p.month = m.month - INTERVAL 1 MONTH
