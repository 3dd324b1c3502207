-- uses: clean_order_records
SELECT category, count(*) AS transaction_count,
       if(count(DISTINCT discount) > 1, regr_intercept(quantity, discount), NULL) AS intercept,
       if(count(DISTINCT discount) > 1, regr_slope(quantity, discount), NULL) AS slope,
       if(count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1, corr(quantity, discount) ^ 2, NULL) AS r_squared
FROM clean_order_records
GROUP BY category
