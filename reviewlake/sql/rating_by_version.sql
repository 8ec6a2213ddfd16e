WITH {{obt}}
SELECT country, store, version, CAST(count(*) AS BIGINT) AS rows, avg(stars) AS avg_stars,
       avg(sentiment_score) AS avg_sentiment_score
FROM obt GROUP BY country, store, version
