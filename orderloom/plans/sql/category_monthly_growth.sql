-- uses: dated_orders
WITH months AS (
    SELECT category, year_month, month_no, sum(revenue)::DOUBLE AS revenue FROM dated_orders GROUP BY ALL
)
SELECT category, year_month, revenue AS total_revenue,
       revenue / (SELECT nullif(revenue, 0) FROM months WHERE category = m.category AND month_no = m.month_no - 1) AS month_ratio,
       revenue / (SELECT nullif(revenue, 0) FROM months WHERE category = m.category AND month_no = m.month_no - 12) AS year_ratio,
       sum(revenue) OVER (PARTITION BY category, year_month[:4] ORDER BY month_no) AS year_to_date,
       coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY month_no), 0), 0) AS month_share
FROM months m
