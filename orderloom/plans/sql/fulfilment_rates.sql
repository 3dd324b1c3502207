-- uses: clean_order_records
SELECT state, payment_method, count(*) AS transaction_count, avg(completed::INTEGER) AS completed_rate,
       avg((order_status = 'Cancelled')::INTEGER) AS cancelled_rate, avg((order_status = 'Returned')::INTEGER) AS returned_rate,
       sum(if(completed, revenue, 0))::DOUBLE AS completed_revenue, sum(if(lost, revenue, 0))::DOUBLE AS lost_revenue,
       sum(if(completed OR lost, 0, revenue))::DOUBLE AS open_revenue
FROM (SELECT *, order_status IN ('Delivered', 'Shipped') AS completed, order_status IN ('Cancelled', 'Returned') AS lost
      FROM clean_order_records)
GROUP BY state, payment_method
