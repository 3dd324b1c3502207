-- uses: dated_orders
SELECT year_month, count(*) FILTER (NOT late) AS closed_count, sum(if(late, 0, revenue))::DOUBLE AS closed_revenue,
       count(*) FILTER (late) AS late_count, sum(if(late, revenue, 0))::DOUBLE AS late_revenue,
       sum(revenue)::DOUBLE AS restated_revenue, max(received_at::DATE - order_day) FILTER (late) AS max_delay_days
FROM (SELECT *, received_at::DATE > last_day(order_day) AS late FROM dated_orders)
GROUP BY year_month
