WITH {{counted_pages}},
bounds AS (SELECT fetch_id, max(page) AS mx FROM landed GROUP BY fetch_id),
stops AS (
  SELECT b.fetch_id, min(g.p) AS stop_page
  FROM bounds b, LATERAL (SELECT unnest(range(1, greatest(b.mx, 0) + 2)) AS p) g
  WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.fetch_id = b.fetch_id AND c.page = g.p)
  GROUP BY b.fetch_id
),
dropped AS (
  SELECT l.fetch_id, max(l.market) AS market, s.stop_page,
         count(*) AS dropped_pages, sum(json_array_length(l.body, '$.reviews')) AS dropped_records
  FROM classified l JOIN stops s USING (fetch_id)
  WHERE l.page > s.stop_page AND l.good
  GROUP BY l.fetch_id, s.stop_page
)
SELECT d.fetch_id, d.market, CAST(d.stop_page AS INTEGER) AS stop_page,
       CAST(l.status AS INTEGER) AS stop_status,
       CAST(d.dropped_pages AS BIGINT) AS dropped_pages,
       CAST(d.dropped_records AS BIGINT) AS dropped_records
FROM dropped d LEFT JOIN landed l ON l.fetch_id = d.fetch_id AND l.page = d.stop_page
