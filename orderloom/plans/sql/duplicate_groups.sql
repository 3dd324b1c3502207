-- uses: judged_lines
SELECT min(line_id) AS first_line_id, transaction_id, count(*) AS copies, count(DISTINCT line) AS spellings,
       count(DISTINCT file_name) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (sum(revenue) - min(revenue))::DOUBLE AS excess_revenue
FROM judged_lines
WHERE feed = 'export_lines' AND reasons IS NULL
GROUP BY content, transaction_id
HAVING copies > 1
