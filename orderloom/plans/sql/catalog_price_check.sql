-- uses: parsed_lines, catalog_price_history
WITH charged AS (
    SELECT line_id, product_id, date, unit_price,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS order_day
    FROM parsed_lines
    WHERE feed = 'catalog_lines' AND unit_price IS NOT NULL
), compared AS (
    SELECT charged.*, count(period_no) AS periods,
           arg_max(history.unit_price, period_no) FILTER (valid_from::DATE <= order_day) AS catalog_price
    FROM charged LEFT JOIN catalog_price_history history USING (product_id)
    GROUP BY ALL
)
SELECT line_id, product_id, date, unit_price, catalog_price,
       CASE WHEN periods = 0 THEN 'unknown_product' WHEN order_day IS NULL THEN 'undated'
            WHEN catalog_price IS NULL THEN 'not_yet_listed' WHEN unit_price = catalog_price THEN 'match'
            WHEN unit_price = -catalog_price THEN 'negated' ELSE 'different' END AS verdict
FROM compared
