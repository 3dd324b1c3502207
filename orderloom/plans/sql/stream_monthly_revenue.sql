-- uses: clean_export_lines
SELECT date[:7] AS year_month, sum(revenue)::DOUBLE AS total_revenue, count(*) AS transaction_count
FROM clean_export_lines
GROUP BY year_month
