-- uses: clean_order_records
SELECT * FROM clean_order_records
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, record_id DESC) = 1
