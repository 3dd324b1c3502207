-- uses: clean_order_records
SELECT record_id, transaction_id, category, product_name, revenue, revenue = max(revenue) OVER () AS is_overall_max
FROM clean_order_records
QUALIFY revenue = max(revenue) OVER (PARTITION BY category)
