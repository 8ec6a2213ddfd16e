facts AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(body) THEN
           status = 200 AND json_type(body) = 'OBJECT'
           AND json_type(body, '$.reviews') = 'ARRAY'
           AND json_array_length(body, '$.reviews') > 0 END, false) AS good,
         coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
           AND json_type(body, '$.reviews') = 'ARRAY' THEN json_array_length(body, '$.reviews') END, 0) AS n_records
  FROM review_pages
  WHERE fetch_id IS NOT NULL AND page IS NOT NULL
),
landed AS (
  SELECT * FROM facts
  QUALIFY row_number() OVER (
    PARTITION BY fetch_id, page
    ORDER BY fetched_at DESC NULLS LAST, good DESC, n_records DESC, status DESC NULLS LAST,
             body DESC NULLS LAST) = 1
),
classified AS (
  SELECT * FROM landed
),
ranked AS (
  SELECT *,
         sum(CASE WHEN good AND page >= 1 THEN 1 ELSE 0 END)
           OVER (PARTITION BY fetch_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS good_so_far
  FROM classified
),
counted AS (
  SELECT * FROM ranked WHERE good AND page >= 1 AND good_so_far = page
),
runs AS (
  SELECT fetch_id, min(fetched_at) AS run_started, max(start) AS run_start
  FROM review_pages GROUP BY fetch_id
)
