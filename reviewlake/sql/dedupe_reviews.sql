WITH {{counted_pages}}, {{fetched_records}}
SELECT id, market, title, review, original_title, stars, iso, version, date,
       deleted, has_response, product, product_id, store
FROM winners
