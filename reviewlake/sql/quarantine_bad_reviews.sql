WITH {{counted_pages}}, {{fetched_records}},
checked AS (
  SELECT *, {{review_day}} AS day FROM records
)
SELECT fetch_id, page, pos, id, date,
       CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
            WHEN day IS NULL THEN 'bad_date'
            WHEN stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5) THEN 'bad_stars' END AS reason
FROM checked
WHERE id IS NULL OR id = '' OR day IS NULL OR stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5)
