WITH {{counted_pages}}, {{fetched_records}},
dated AS (
  SELECT fetch_id, market, run_start, {{review_day}} AS day, TRY_CAST(run_start AS DATE) AS start_day
  FROM records WHERE run_start IS NOT NULL
)
SELECT fetch_id, max(market) AS market, max(run_start) AS start,
       CAST(count(*) AS BIGINT) AS late_records, min(day) AS oldest_day
FROM dated
WHERE day IS NOT NULL AND start_day IS NOT NULL AND day < start_day
GROUP BY fetch_id
