-- uses: clean_order_records
WITH medians AS (
    SELECT product_id, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price
    FROM (SELECT product_id, list(unit_price ORDER BY unit_price) AS prices FROM clean_order_records GROUP BY product_id)
)
SELECT record_id, product_id, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction
FROM clean_order_records JOIN medians USING (product_id)
WHERE unit_price > 4 * median_price OR 4 * unit_price < median_price
