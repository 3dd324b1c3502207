-- uses: clean_order_records
SELECT update_id, transaction_id, customer_id, order_status, revenue, received_at, changed_at
FROM clean_order_records
JOIN (SELECT DISTINCT update_id, transaction_id, changed_at
      FROM order_updates
      WHERE NOT is_deleted AND order_status = 'Cancelled') USING (transaction_id)
WHERE order_status <> 'Cancelled' AND changed_at BETWEEN received_at AND received_at + INTERVAL 48 HOUR
