-- uses: orders_with_day
SELECT *, date[:7] AS year_month, year(order_day) * 12 + month(order_day) AS month_no
FROM orders_with_day
WHERE order_day IS NOT NULL
