-- uses: valid_records
WITH candidates AS (
    SELECT r.record_id, c.city, c.state
    FROM order_records r JOIN city_list c ON nfc_normalize(lower(r.city)) = nfc_normalize(lower(c.city))
    QUALIFY rank() OVER (PARTITION BY r.record_id ORDER BY c.state IS DISTINCT FROM r.state) = 1
), places AS (
    SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY record_id) = 1
), days AS (
    SELECT record_id, replace(date[:10], '/', '-') AS day
    FROM order_records
    WHERE regexp_full_match(date, '(?s)[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2}T.*')
      AND day >= '0001' AND try_cast(day AS DATE) IS NOT NULL
), mended AS (
    SELECT r.* EXCLUDE (received_at) REPLACE (
               coalesce(day, r.date) AS date, coalesce(p.product_name, r.product_name) AS product_name,
               coalesce(p.category, r.category) AS category, coalesce(r.discount, 0) AS discount,
               coalesce(c.city, r.city) AS city, coalesce(c.state, r.state) AS state),
           concat_ws(',', if(day IS NOT NULL, 'date', NULL),
                     if(coalesce(p.product_name, r.product_name) IS DISTINCT FROM r.product_name, 'product_name', NULL),
                     if(coalesce(p.category, r.category) IS DISTINCT FROM r.category, 'category', NULL),
                     if(r.discount IS NULL, 'discount', NULL),
                     if(coalesce(c.city, r.city) IS DISTINCT FROM r.city, 'city', NULL),
                     if(coalesce(c.state, r.state) IS DISTINCT FROM r.state, 'state', NULL)) AS changed,
           r.record_id IN (SELECT record_id FROM valid_records) AS was_valid
    FROM order_records r
    LEFT JOIN product_list p ON p.product_id = r.product_id
    LEFT JOIN places c ON c.record_id = r.record_id
    LEFT JOIN days d ON d.record_id = r.record_id
), cleaned AS (
    -- of mended AS order_records: valid_records
)
SELECT min(record_id) AS record_id, * EXCLUDE (record_id, changed, was_valid),
       arg_min(changed, record_id) AS mended_columns, NOT bool_or(was_valid) AS recovered
FROM cleaned
GROUP BY ALL
