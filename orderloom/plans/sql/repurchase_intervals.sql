-- uses: dated_orders
WITH visits AS (
    SELECT category, customer_id, order_day - lag(order_day) OVER (PARTITION BY customer_id, category ORDER BY order_day) AS gap
    FROM dated_orders
    GROUP BY category, customer_id, order_day
)
SELECT category, count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) FILTER (gap > 0) AS repeat_buyers,
       count(gap) AS gap_count, avg(gap) AS mean_gap_days,
       list(gap ORDER BY gap NULLS LAST)[(gap_count + 1) // 2] AS median_gap_days,
       list(gap ORDER BY gap NULLS LAST)[(9 * gap_count + 9) // 10] AS p90_gap_days
FROM visits
GROUP BY category
