-- uses: dated_orders
WITH members AS (
    SELECT customer_id, min(year_month) AS cohort_month, min(month_no) AS first_month,
           count(*) OVER (PARTITION BY min(month_no)) AS cohort_size
    FROM dated_orders
    GROUP BY customer_id
)
SELECT cohort_month, (month_no - first_month)::INTEGER AS months_since, count(DISTINCT customer_id) AS active_customers,
       cohort_size, active_customers / cohort_size AS retention, sum(revenue)::DOUBLE AS total_revenue
FROM dated_orders JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
