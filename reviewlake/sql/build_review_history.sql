WITH {{counted_pages}}, {{fetched_records}},
by_run AS (
  SELECT *, {'t': title, 'r': review, 'o': original_title, 's': stars, 'i': iso, 'v': version, 'd': date, 'x': deleted,
             'h': has_response, 'p': product, 'q': product_id, 'e': store} AS content
  FROM records WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY market, id, fetch_id ORDER BY page DESC, pos DESC) = 1
),
marked AS (
  SELECT *, lag(fetch_id) OVER w IS NULL OR lag(content) OVER w IS DISTINCT FROM content AS changed
  FROM by_run WINDOW w AS (PARTITION BY market, id ORDER BY run_started, fetch_id)
)
SELECT market, id, CAST(row_number() OVER w AS BIGINT) AS revision, run_started AS valid_from,
       lead(run_started) OVER w AS valid_to, title, review, original_title, stars, iso, version, date,
       deleted, has_response, product, product_id, store
FROM marked WHERE changed
WINDOW w AS (PARTITION BY market, id ORDER BY run_started, fetch_id)
