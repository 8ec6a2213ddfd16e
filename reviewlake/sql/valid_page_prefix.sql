WITH {{counted_pages}}
SELECT fetch_id, market, page, body, CAST(json_array_length(body, '$.reviews') AS BIGINT) AS records
FROM counted
