-- uses: clean_order_records
WITH purchases AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM clean_order_records
    GROUP BY customer_id, product_id
)
SELECT one.product_id, other.product_id AS other_product_id, one.buyers, other.buyers AS other_buyers,
       count(*) AS both_buyers
FROM purchases one
JOIN purchases other ON one.customer_id = other.customer_id AND one.product_id <> other.product_id
GROUP BY ALL
