-- uses: clean_order_records
SELECT date[:7] AS year_month, sum(revenue)::DOUBLE AS total_revenue, count(*) AS transaction_count
FROM clean_order_records
GROUP BY year_month
