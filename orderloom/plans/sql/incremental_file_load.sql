-- uses: judged_lines
WITH lines AS (
    SELECT line_id, reasons, revenue, reasons IS NULL AND row_number() OVER (PARTITION BY content ORDER BY landed_at) = 1 AS is_new
    FROM judged_lines
    WHERE feed = 'export_lines'
), loads AS (
    SELECT year(landed_at) || '-Q' || quarter(landed_at) AS load_quarter, count(DISTINCT file_name) AS files,
           count(is_new) AS raw_rows, count(reasons) AS rejected_rows,
           count(*) FILTER (reasons IS NULL AND NOT is_new) AS repeated_rows, count(*) FILTER (is_new) AS inserted_rows,
           sum(if(is_new, revenue, 0)) AS added_revenue
    FROM export_lines LEFT JOIN lines USING (line_id)
    GROUP BY load_quarter
)
SELECT * EXCLUDE (added_revenue), (sum(inserted_rows) OVER so_far)::BIGINT AS table_rows,
       (sum(added_revenue) OVER so_far)::DOUBLE AS table_revenue
FROM loads
WINDOW so_far AS (ORDER BY load_quarter)
