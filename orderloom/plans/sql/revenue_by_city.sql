-- uses: clean_order_records
SELECT city, sum(revenue)::DOUBLE AS total_revenue FROM clean_order_records GROUP BY city
