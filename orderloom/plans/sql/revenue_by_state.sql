-- uses: clean_order_records
SELECT state, sum(revenue)::DOUBLE AS total_revenue FROM clean_order_records GROUP BY state
