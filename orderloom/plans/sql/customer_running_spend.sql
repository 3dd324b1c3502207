-- uses: dated_orders
SELECT record_id, customer_id, order_day, row_number() OVER history AS order_no,
       (sum(revenue) OVER history)::DOUBLE AS running_spend,
       order_day - lag(order_day) OVER history AS days_since_previous, lag(category) OVER history AS previous_category
FROM dated_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_day, record_id)
