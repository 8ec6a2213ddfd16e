WITH {{counted_pages}}, {{fetched_records}},
per_run AS (
  SELECT fetch_id, max(market) AS market, count(*) AS landed_pages FROM landed GROUP BY fetch_id
),
consumed AS (
  SELECT fetch_id, count(*) AS pages_processed,
         sum(json_array_length(body, '$.reviews')) AS records
  FROM counted GROUP BY fetch_id
),
missing AS (
  SELECT fetch_id, count(*) AS rejected FROM records WHERE id IS NULL OR id = '' GROUP BY fetch_id
)
SELECT p.fetch_id, p.market, CAST(p.landed_pages AS BIGINT) AS landed_pages,
       CAST(coalesce(c.pages_processed, 0) AS BIGINT) AS pages_processed,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records,
       CAST(coalesce(m.rejected, 0) AS BIGINT) AS rejected
FROM per_run p LEFT JOIN consumed c USING (fetch_id) LEFT JOIN missing m USING (fetch_id)
