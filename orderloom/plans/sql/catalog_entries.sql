WITH readable AS MATERIALIZED (
    SELECT page_id, fetched_at, body FROM catalog_pages WHERE http_status < 400 AND json_valid(body)
), elements AS (
    SELECT page_id, fetched_at, unnest(products) AS product, generate_subscripts(products, 1) AS position
    FROM (SELECT page_id, fetched_at, json_extract(body, '$.products[*]') AS products FROM readable)
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(trim(piece), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(try_cast(piece AS DOUBLE)) THEN try_cast(piece AS DOUBLE) END
               FOR piece IN json_extract_string(product, ['$.price', '$.rating'])] AS numbers
    FROM elements
)
SELECT page_id, position, fetched_at,
       if(json_type(product, '$.id') IN ('BIGINT', 'UBIGINT'), try_cast(product ->> '$.id' AS BIGINT), NULL) AS id,
       if(json_type(product, '$.title') = 'VARCHAR', product ->> '$.title', NULL) AS title,
       if(json_type(product, '$.category') = 'VARCHAR', product ->> '$.category', NULL) AS category,
       numbers[1] AS price, numbers[2] AS rating
FROM typed
