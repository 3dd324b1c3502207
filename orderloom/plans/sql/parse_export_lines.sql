-- uses: parsed_lines
SELECT * EXCLUDE (feed, file_name, line_no, landed_at, line) FROM parsed_lines WHERE feed = 'export_lines'
