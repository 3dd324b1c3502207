-- uses: orders_with_day
SELECT if(order_day IS NULL, 'undated', date[:7]) AS order_month, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity,
       sum(revenue)::DOUBLE AS total_revenue, count(*) - count(rating) AS unrated_count,
       min(order_day) AS first_day, max(order_day) AS last_day
FROM orders_with_day
GROUP BY order_month
