-- uses: orders_with_day
WITH firsts AS (
    SELECT *, min(record_id) OVER (PARTITION BY customer_id) AS of_customer,
           min(record_id) OVER (PARTITION BY product_id, product_name, category) AS of_product,
           min(record_id) OVER (PARTITION BY city, state) AS of_place
    FROM orders_with_day
)
SELECT record_id, dense_rank() OVER (ORDER BY of_customer) AS customer_key,
       dense_rank() OVER (ORDER BY of_product) AS product_key, dense_rank() OVER (ORDER BY of_place) AS place_key,
       order_day, quantity, revenue
FROM firsts
