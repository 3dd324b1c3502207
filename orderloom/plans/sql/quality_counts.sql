-- uses: judged_lines, clean_order_records
WITH counts AS (
    SELECT feed, count(line_id) AS raw_rows, count(*) FILTER (field_count <> 14) AS malformed_rows,
           count(revenue) AS valid_rows, count(DISTINCT content) FILTER (revenue IS NOT NULL) AS final_rows
    FROM (VALUES ('export_lines'), ('catalog_lines')) feeds(feed)
    LEFT JOIN judged_lines USING (feed)
    GROUP BY feed
    UNION ALL
    SELECT 'order_records', count(*), 0, (SELECT count(*) FROM valid_records), (SELECT count(*) FROM clean_order_records)
    FROM order_records
)
SELECT feed, raw_rows, malformed_rows, raw_rows - malformed_rows - valid_rows AS invalid_rows, valid_rows,
       valid_rows - final_rows AS duplicate_rows, final_rows
FROM counts
