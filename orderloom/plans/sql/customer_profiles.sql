-- uses: orders_with_day
SELECT customer_id, count(*) AS transaction_count, sum(revenue)::DOUBLE AS total_spend,
       count(DISTINCT product_name) AS unique_products, min(order_day) AS first_day, max(order_day) AS last_day,
       avg(rating) AS avg_rating, first(category ORDER BY category_spend DESC, category) AS top_category,
       last(city ORDER BY received_at, record_id) AS last_city, last(state ORDER BY received_at, record_id) AS last_state
FROM (SELECT *, sum(revenue) OVER (PARTITION BY customer_id, category) AS category_spend FROM orders_with_day)
GROUP BY customer_id
