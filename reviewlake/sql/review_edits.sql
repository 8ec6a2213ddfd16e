WITH {{counted_pages}}, {{fetched_records}},
keyed AS (
  SELECT * FROM records WHERE id IS NOT NULL AND id <> ''
)
SELECT market, id,
       CAST(count(DISTINCT (title, review, original_title, stars, iso, version, date, deleted,
                            has_response, product, product_id, store)) AS BIGINT) AS versions,
       CAST(count(DISTINCT fetch_id) AS BIGINT) AS runs,
       arg_min_null(stars, (run_started, fetch_id, page, pos)) AS first_stars,
       arg_max_null(stars, (run_started, fetch_id, page, pos)) AS last_stars
FROM keyed
GROUP BY market, id
HAVING count(DISTINCT (title, review, original_title, stars, iso, version, date, deleted,
                       has_response, product, product_id, store)) >= 2
