WITH {{obt}},
dated AS (SELECT *, {{review_day}} AS day FROM obt)
SELECT country, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       CAST(count(*) AS BIGINT) AS rows, avg(sentiment_score) AS avg_sentiment_score,
       avg(sentiment_magnitude) AS avg_sentiment_magnitude
FROM dated WHERE day IS NOT NULL
GROUP BY 1, 2, 3
