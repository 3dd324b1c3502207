-- uses: dated_orders
WITH customers AS (
    SELECT customer_id, max(max(order_day)) OVER () - max(order_day) AS recency_days, count(*) AS frequency,
           sum(revenue) AS spend, count(*) OVER () AS everyone
    FROM dated_orders
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, spend::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // everyone)::INTEGER AS m_score
FROM customers
