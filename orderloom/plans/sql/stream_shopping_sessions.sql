-- uses: clean_order_records
WITH pauses AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at) AS pause FROM clean_order_records
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY received_at) AS visit FROM pauses
)
SELECT customer_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS transaction_count,
       sum(revenue)::DOUBLE AS total_revenue
FROM numbered
GROUP BY customer_id, visit
