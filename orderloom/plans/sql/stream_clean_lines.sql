-- uses: judged_lines
SELECT * EXCLUDE (feed, line_id, file_name, line_no, landed_at, line, field_count, reasons, content),
       min(landed_at) AS first_landed_at
FROM judged_lines
WHERE feed = 'export_lines' AND reasons IS NULL
GROUP BY ALL
