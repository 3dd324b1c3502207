-- uses: clean_order_records
SELECT category, sum(revenue)::DOUBLE AS total_revenue FROM clean_order_records GROUP BY category
