-- uses: dated_orders
WITH ranked AS (
    SELECT state, year_month, month_no, product_name, sum(revenue) AS revenue,
           row_number() OVER (PARTITION BY state, month_no ORDER BY sum(revenue) DESC, product_name) AS rank,
           sum(sum(revenue)) OVER (PARTITION BY state, month_no) AS market
    FROM dated_orders
    GROUP BY state, year_month, month_no, product_name
)
SELECT now.state, now.year_month, now.rank, now.product_name, now.revenue::DOUBLE AS total_revenue,
       coalesce(now.revenue::DOUBLE / nullif(now.market, 0), 0) AS revenue_share, earlier.rank AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier
  ON earlier.state = now.state AND earlier.product_name = now.product_name AND earlier.month_no = now.month_no - 1
WHERE now.rank <= 10
