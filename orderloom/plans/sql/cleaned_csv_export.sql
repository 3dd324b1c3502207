-- uses: clean_export_lines
SELECT concat_ws(',', transaction_id, date, customer_id, product_id, product_name, category, quantity,
                 unit_price, abs(discount), payment_method, city, state, order_status,
                 coalesce(rating::VARCHAR, 'None'), regexp_replace(revenue::VARCHAR, '0$', '')) AS line
FROM clean_export_lines
