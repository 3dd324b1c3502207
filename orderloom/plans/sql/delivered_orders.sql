-- uses: clean_order_records
SELECT * EXCLUDE (received_at) FROM clean_order_records WHERE order_status = 'Delivered'
