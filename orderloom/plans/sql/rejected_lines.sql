-- uses: judged_lines
SELECT line_id, file_name, line_no, line, reasons FROM judged_lines WHERE feed = 'export_lines' AND reasons IS NOT NULL
