WITH {{obt}}
SELECT country, CAST(rank AS INTEGER) AS rank, id, date, sentiment_score, sentiment_magnitude, review FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY sentiment_score ASC,
      sentiment_magnitude DESC NULLS LAST, id ASC, date ASC NULLS LAST) AS rank
  FROM obt WHERE sentiment_score IS NOT NULL)
WHERE rank <= 10
