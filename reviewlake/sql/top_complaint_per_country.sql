WITH {{obt}},
means AS (
  SELECT country, 'payment' AS label, avg(payment) AS m FROM obt GROUP BY country
  UNION ALL SELECT country, 'login', avg(login) FROM obt GROUP BY country
  UNION ALL SELECT country, 'order', avg("order") FROM obt GROUP BY country
  UNION ALL SELECT country, 'scan', avg(scan) FROM obt GROUP BY country
  UNION ALL SELECT country, 'reward', avg(reward) FROM obt GROUP BY country
  UNION ALL SELECT country, 'registration', avg(registration) FROM obt GROUP BY country
)
SELECT country, label, m AS mean_score FROM means WHERE m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY m DESC, label ASC) = 1
