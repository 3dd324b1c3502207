-- uses: clean_order_records
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, product_name) AS rank, product_name, sum(revenue)::DOUBLE AS total_revenue
FROM clean_order_records
GROUP BY product_name
QUALIFY rank <= 10
