-- uses: stream_clean_lines
SELECT * EXCLUDE (first_landed_at) FROM stream_clean_lines
