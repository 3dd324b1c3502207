-- uses: valid_records
WITH judged AS (
    SELECT received_at::DATE AS received_day, rating, record_id IN (SELECT record_id FROM valid_records) AS is_valid,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS order_day
    FROM order_records
)
SELECT received_day, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND order_day IS NULL) AS undated_rows,
       count(*) FILTER (is_valid AND received_day - order_day > 1) AS late_rows,
       count(*) FILTER (is_valid AND rating IS NULL) AS unrated_rows,
       invalid_rows / row_count AS invalid_share, invalid_rows * 20 > row_count AS alert
FROM judged
GROUP BY received_day
