-- uses: clean_order_records
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, customer_id) AS rank, customer_id, sum(revenue)::DOUBLE AS total_spend
FROM clean_order_records
GROUP BY customer_id
QUALIFY rank <= 10
