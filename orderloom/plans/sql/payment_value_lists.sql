-- uses: clean_order_records
SELECT payment_method, date, list(revenue::DOUBLE ORDER BY revenue) AS revenues, count(*) AS transaction_count,
       sum(revenue)::DOUBLE AS total_revenue
FROM clean_order_records
GROUP BY payment_method, date
