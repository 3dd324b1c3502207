-- uses: valid_records
SELECT min(record_id) AS record_id, * EXCLUDE (record_id, received_at), min(received_at) AS received_at
FROM valid_records
GROUP BY ALL
