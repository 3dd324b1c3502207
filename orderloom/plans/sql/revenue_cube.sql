-- uses: clean_order_records
SELECT year_month, category, state, payment_method, count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
       sum(revenue)::DOUBLE AS total_revenue, ((sum(revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, date[:7] AS year_month FROM clean_order_records)
GROUP BY CUBE (year_month, category, state, payment_method)
HAVING count(*) > 0
