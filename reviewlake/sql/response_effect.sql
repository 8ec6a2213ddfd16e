WITH {{counted_pages}}, {{fetched_records}},
by_run AS (
  SELECT * FROM records WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY market, id, fetch_id ORDER BY page DESC, pos DESC) = 1
),
pairs AS (
  SELECT market, has_response AS had, stars AS before, lead(has_response) OVER w AS answered, lead(stars) OVER w AS after
  FROM by_run WINDOW w AS (PARTITION BY market, id ORDER BY run_started, fetch_id)
)
SELECT market, answered, CAST(count(*) AS BIGINT) AS pairs, avg(before) AS stars_before, avg(after) AS stars_after,
       count(*) FILTER (after > before) / count(*) AS raised_share, count(*) FILTER (after < before) / count(*) AS lowered_share
FROM pairs WHERE NOT had AND answered IS NOT NULL AND before IS NOT NULL AND after IS NOT NULL
GROUP BY market, answered
