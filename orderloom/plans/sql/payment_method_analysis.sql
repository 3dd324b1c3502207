-- uses: clean_order_records
SELECT payment_method, count(*) AS transaction_count, sum(revenue)::DOUBLE AS total_revenue,
       ((sum(revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_transaction_value
FROM clean_order_records
GROUP BY payment_method
