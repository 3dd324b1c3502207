-- uses: clean_order_records
SELECT payment_method, date, page, list(revenue::DOUBLE ORDER BY revenue) AS revenues, count(*) AS transaction_count,
       sum(revenue)::DOUBLE AS total_revenue
FROM (SELECT *, (row_number() OVER (PARTITION BY payment_method, date ORDER BY revenue) + 99) // 100 AS page
      FROM clean_order_records)
GROUP BY payment_method, date, page
