-- uses: dated_orders
WITH metrics AS (
    SELECT category, year(order_day)::INTEGER AS year, month(order_day) AS m,
           unnest(['revenue', 'count']) AS metric, unnest([revenue, 1]) AS value
    FROM dated_orders
)
SELECT category, year, metric,
       sum(if(m = 1, value, 0))::DOUBLE AS m01, sum(if(m = 2, value, 0))::DOUBLE AS m02,
       sum(if(m = 3, value, 0))::DOUBLE AS m03, sum(if(m = 4, value, 0))::DOUBLE AS m04,
       sum(if(m = 5, value, 0))::DOUBLE AS m05, sum(if(m = 6, value, 0))::DOUBLE AS m06,
       sum(if(m = 7, value, 0))::DOUBLE AS m07, sum(if(m = 8, value, 0))::DOUBLE AS m08,
       sum(if(m = 9, value, 0))::DOUBLE AS m09, sum(if(m = 10, value, 0))::DOUBLE AS m10,
       sum(if(m = 11, value, 0))::DOUBLE AS m11, sum(if(m = 12, value, 0))::DOUBLE AS m12,
       sum(value)::DOUBLE AS total
FROM metrics
GROUP BY category, year, metric
