-- uses: valid_records, usable_updates
WITH cutoffs AS (
    SELECT unnest(range(1, 6)) AS version,
           unnest(['2023-07-01', '2024-01-01', '2024-07-01', '2025-01-01', 'infinity']::TIMESTAMP[]) AS cutoff
), orders AS (
    SELECT * EXCLUDE (record_id, received_at), min(record_id) AS id, min(received_at) AS moment
    FROM valid_records JOIN cutoffs ON received_at < cutoff
    GROUP BY ALL
), candidates AS (
    SELECT version, transaction_id, order_status, revenue, false AS is_deleted, 0 AS tier, moment, id FROM orders
    UNION ALL
    SELECT version, transaction_id, order_status, revenue, is_deleted, 1, changed_at, update_id
    FROM usable_updates JOIN cutoffs ON changed_at < cutoff
), winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY version, transaction_id ORDER BY tier DESC, moment DESC, id DESC) = 1
)
SELECT version, order_status, count(*) AS transaction_count, sum(revenue)::DOUBLE AS total_revenue
FROM winners
WHERE NOT is_deleted
GROUP BY version, order_status
