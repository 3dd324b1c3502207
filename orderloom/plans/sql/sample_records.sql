-- uses: clean_order_records
SELECT row_number() OVER (ORDER BY transaction_id, record_id) AS position, transaction_id, product_name, category, revenue, order_status
FROM clean_order_records
QUALIFY position <= 5
