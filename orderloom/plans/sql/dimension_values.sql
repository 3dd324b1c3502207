-- uses: clean_order_records
SELECT dimension, value, count(*) AS order_count, count(*) OVER (PARTITION BY dimension) AS distinct_values
FROM clean_order_records UNPIVOT (value FOR dimension IN (category, product_name, payment_method, city, state, order_status))
GROUP BY dimension, value
