WITH {{counted_pages}}, {{fetched_records}}
SELECT fetch_id, market, page, pos, id, title, review, original_title, stars, iso, version, date,
       deleted, has_response, product, product_id, store
FROM records
