-- uses: judged_lines
WITH orders AS (
    SELECT content, date[:7] AS year_month, customer_id, quantity, revenue,
           if(bool_or(feed = 'export_lines'), 'export', 'catalog') AS origin
    FROM judged_lines
    WHERE reasons IS NULL
    GROUP BY ALL
)
SELECT coalesce(origin, 'all') AS source, year_month, count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
       sum(revenue)::DOUBLE AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM orders
GROUP BY year_month, ROLLUP (origin)
