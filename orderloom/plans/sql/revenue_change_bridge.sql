-- uses: dated_orders
WITH months AS (
    SELECT DISTINCT year_month, month_no FROM dated_orders WHERE month_no - 12 IN (SELECT month_no FROM dated_orders)
), products AS (
    SELECT category, m.year_month,
           sum(quantity) FILTER (o.month_no < m.month_no) AS q0,
           sum((revenue::DECIMAL(24, 2) * 100)::HUGEINT) FILTER (o.month_no < m.month_no) AS r0,
           sum(quantity) FILTER (o.month_no = m.month_no) AS q1,
           sum((revenue::DECIMAL(24, 2) * 100)::HUGEINT) FILTER (o.month_no = m.month_no) AS r1,
           (2 * q1 * r0 + q0) // (2 * q0) AS e
    FROM months m JOIN dated_orders o ON o.month_no IN (m.month_no, m.month_no - 12)
    GROUP BY category, m.year_month, product_id
)
SELECT category, year_month, coalesce(sum(r0), 0) / 100 AS previous_revenue,
       coalesce(sum(e - r0), 0) / 100 AS volume_effect, coalesce(sum(r1 - e), 0) / 100 AS price_effect,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0) / 100 AS gained_revenue,
       coalesce(sum(r0) FILTER (r1 IS NULL), 0) / 100 AS lost_revenue, coalesce(sum(r1), 0) / 100 AS total_revenue
FROM products
GROUP BY ALL
