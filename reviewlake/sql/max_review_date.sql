SELECT m.country_merge AS market, max(r.date) AS max_date
FROM markets m LEFT JOIN reviews r ON r.market = m.country_merge AND r.date IS NOT NULL
GROUP BY m.country_merge
