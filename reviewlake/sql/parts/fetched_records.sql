raw_records AS (
  SELECT c.fetch_id, c.market, c.page, CAST(i.pos AS INTEGER) AS pos,
         json_extract(c.body, '$.reviews[' || i.pos || ']') AS rec,
         r.run_started, r.run_start
  FROM counted c
  JOIN runs r USING (fetch_id),
  LATERAL (SELECT unnest(range(CAST(json_array_length(c.body, '$.reviews') AS BIGINT))) AS pos) i
),
field_texts AS (
  SELECT fetch_id, market, page, pos, run_started, run_start, rec,
         CASE WHEN json_type(rec, '$.stars') = 'VARCHAR' THEN json_extract_string(rec, '$.stars')
              WHEN json_type(rec, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.stars') AS VARCHAR)
         END AS stars_txt,
         CASE WHEN json_type(rec, '$.product') = 'VARCHAR' THEN json_extract_string(rec, '$.product')
              WHEN json_type(rec, '$.product') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.product') AS VARCHAR)
         END AS product_txt
  FROM raw_records
),
records AS (
  SELECT fetch_id, market, page, pos, run_started, run_start,
    CASE WHEN json_type(rec, '$.id') IS NULL OR json_type(rec, '$.id') = 'NULL' THEN NULL WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id') ELSE CAST(json_extract(rec, '$.id') AS VARCHAR) END AS id,
    CASE WHEN json_type(rec, '$.title') IS NULL OR json_type(rec, '$.title') = 'NULL' THEN NULL WHEN json_type(rec, '$.title') = 'VARCHAR' THEN json_extract_string(rec, '$.title') ELSE CAST(json_extract(rec, '$.title') AS VARCHAR) END AS title,
    CASE WHEN json_type(rec, '$.review') IS NULL OR json_type(rec, '$.review') = 'NULL' THEN NULL WHEN json_type(rec, '$.review') = 'VARCHAR' THEN json_extract_string(rec, '$.review') ELSE CAST(json_extract(rec, '$.review') AS VARCHAR) END AS review,
    CASE WHEN json_type(rec, '$.original_title') IS NULL OR json_type(rec, '$.original_title') = 'NULL' THEN NULL WHEN json_type(rec, '$.original_title') = 'VARCHAR' THEN json_extract_string(rec, '$.original_title') ELSE CAST(json_extract(rec, '$.original_title') AS VARCHAR) END AS original_title,
    CASE WHEN regexp_full_match(stars_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(stars_txt AS DOUBLE) END AS stars,
    CASE WHEN json_type(rec, '$.iso') IS NULL OR json_type(rec, '$.iso') = 'NULL' THEN NULL WHEN json_type(rec, '$.iso') = 'VARCHAR' THEN json_extract_string(rec, '$.iso') ELSE CAST(json_extract(rec, '$.iso') AS VARCHAR) END AS iso,
    CASE WHEN json_type(rec, '$.version') IS NULL OR json_type(rec, '$.version') = 'NULL' THEN NULL WHEN json_type(rec, '$.version') = 'VARCHAR' THEN json_extract_string(rec, '$.version') ELSE CAST(json_extract(rec, '$.version') AS VARCHAR) END AS version,
    CASE WHEN json_type(rec, '$.date') IS NULL OR json_type(rec, '$.date') = 'NULL' THEN NULL WHEN json_type(rec, '$.date') = 'VARCHAR' THEN json_extract_string(rec, '$.date') ELSE CAST(json_extract(rec, '$.date') AS VARCHAR) END AS date,
    CASE WHEN json_type(rec, '$.deleted') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.deleted') AS BOOLEAN) END AS deleted,
    CASE WHEN json_type(rec, '$.has_response') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.has_response') AS BOOLEAN) END AS has_response,
    CASE WHEN regexp_full_match(product_txt, '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(product_txt, '\.0*$', '') AS BIGINT) END AS product,
    CASE WHEN json_type(rec, '$.product_id') IS NULL OR json_type(rec, '$.product_id') = 'NULL' THEN NULL WHEN json_type(rec, '$.product_id') = 'VARCHAR' THEN json_extract_string(rec, '$.product_id') ELSE CAST(json_extract(rec, '$.product_id') AS VARCHAR) END AS product_id,
    CASE WHEN json_type(rec, '$.store') IS NULL OR json_type(rec, '$.store') = 'NULL' THEN NULL WHEN json_type(rec, '$.store') = 'VARCHAR' THEN json_extract_string(rec, '$.store') ELSE CAST(json_extract(rec, '$.store') AS VARCHAR) END AS store
  FROM field_texts
),
winners AS (
  SELECT * FROM records
  WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY market, id
                             ORDER BY run_started DESC, fetch_id DESC, page DESC, pos DESC) = 1
)
