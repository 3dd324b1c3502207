-- uses: base_orders, usable_updates
WITH versions AS (
    SELECT transaction_id, order_status, least(received_at, first_change) AS starts_at, NULL AS update_id
    FROM base_orders
    LEFT JOIN (SELECT transaction_id, min(changed_at) AS first_change FROM usable_updates GROUP BY ALL) USING (transaction_id)
    UNION ALL
    SELECT transaction_id, if(is_deleted, NULL, order_status), changed_at, update_id FROM usable_updates
), changes AS (
    SELECT *, row_number() OVER history AS place, place = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER history AS changed
    FROM versions
    WINDOW history AS (PARTITION BY transaction_id ORDER BY starts_at, update_id NULLS FIRST)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY transaction_id ORDER BY place) AS period_no FROM changes
)
SELECT transaction_id, period_no, order_status, min(starts_at) AS valid_from,
       lead(min(starts_at)) OVER (PARTITION BY transaction_id ORDER BY period_no) AS valid_to, count(*) AS version_count
FROM numbered
GROUP BY transaction_id, period_no, order_status
