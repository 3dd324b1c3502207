-- uses: clean_order_records
SELECT customer_id, count(*) AS transaction_count, sum(revenue)::DOUBLE AS total_spend, max(received_at) AS last_order_at,
       min(received_at) FILTER (so_far >= 1000) AS high_value_at
FROM (SELECT *, sum(revenue) OVER (PARTITION BY customer_id ORDER BY received_at) AS so_far FROM clean_order_records)
GROUP BY customer_id
