-- uses: clean_order_records
SELECT product_name, sum(quantity)::BIGINT AS total_quantity FROM clean_order_records GROUP BY product_name
