WITH lines AS (
    SELECT 'export_lines' AS feed, * FROM export_lines
    UNION ALL
    SELECT 'catalog_lines', * FROM catalog_lines
), split AS (
    SELECT *, len(string_split(line, ',')) AS field_count,
           CASE WHEN field_count = 14 THEN
               [regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
                FOR piece IN string_split(line, ',')]
           END AS texts
    FROM lines
    WHERE line <> 'transaction_id,date,customer_id,product_id,product_name,category,quantity,'
                  || 'unit_price,discount,payment_method,city,state,order_status,rating'
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(try_cast(piece AS DOUBLE)) THEN try_cast(piece AS DOUBLE) END
               FOR piece IN texts] AS numbers
    FROM split
)
SELECT feed, line_id, file_name, line_no, landed_at, line, field_count,
       texts[1] AS transaction_id, texts[2] AS date, texts[3] AS customer_id, texts[4] AS product_id,
       texts[5] AS product_name, texts[6] AS category,
       CASE WHEN regexp_full_match(texts[7], '[+-]?[0-9]+') THEN try_cast(texts[7] AS BIGINT) END AS quantity,
       numbers[8] AS unit_price, CASE WHEN texts[9] = '' THEN 0 ELSE numbers[9] END AS discount,
       texts[10] AS payment_method, texts[11] AS city, texts[12] AS state, texts[13] AS order_status,
       numbers[14] AS rating
FROM typed
