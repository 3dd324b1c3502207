-- uses: clean_order_records
SELECT p.product_id, p.product_name, p.category, count(record_id) AS transaction_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(*) FILTER (order_status = 'Returned') AS returned_count,
       sum(discount * quantity) / sum(quantity) AS avg_discount, avg(rating) AS avg_rating,
       row_number() OVER (PARTITION BY p.category ORDER BY coalesce(sum(revenue), 0) DESC, p.product_id) AS category_rank
FROM product_list p LEFT JOIN clean_order_records o USING (product_id)
GROUP BY p.product_id, p.product_name, p.category
