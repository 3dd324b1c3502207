-- uses: clean_order_records
SELECT received_at::DATE - days_in::INTEGER AS window_start, category, count(*) AS transaction_count,
       sum(quantity)::BIGINT AS total_quantity, sum(revenue)::DOUBLE AS total_revenue
FROM (SELECT *, unnest(range(7)) AS days_in FROM clean_order_records)
GROUP BY window_start, category
