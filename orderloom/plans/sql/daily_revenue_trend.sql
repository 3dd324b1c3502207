-- uses: dated_orders
WITH seen AS (
    SELECT state, customer_id, revenue, age, order_day + age::INTEGER AS seen_from
    FROM (SELECT state, customer_id, revenue, order_day, unnest(range(29)) AS age FROM dated_orders)
)
SELECT state, seen_from AS order_day, count(*) FILTER (age = 0) AS transaction_count,
       sum(if(age = 0, revenue, 0))::DOUBLE AS total_revenue, sum(if(age < 7, revenue, 0))::DOUBLE / 7 AS avg_revenue_7d,
       count(DISTINCT customer_id) FILTER (age < 28) AS customers_28d,
       sum(if(age > 0, revenue, 0)) > 0 AND 14 * sum(if(age = 0, revenue, 0)) > sum(if(age > 0, revenue, 0)) AS is_spike
FROM seen
GROUP BY state, seen_from
HAVING transaction_count > 0
