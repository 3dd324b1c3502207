-- uses: base_orders, usable_updates
WITH winners AS (
    SELECT * FROM usable_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (record_id, received_at), NULL::BIGINT AS last_update_id
FROM base_orders ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_deleted), update_id FROM winners WHERE NOT is_deleted
