-- uses: clean_order_records
SELECT order_status, sum(revenue)::DOUBLE AS total_revenue, count(*) AS transaction_count
FROM clean_order_records
GROUP BY order_status
