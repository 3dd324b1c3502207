-- uses: judged_lines, reported_lines
WITH lines AS (
    SELECT line_id, revenue,
           coalesce(string_split(reasons, ',')[1],
                    if(line_id = min(line_id) OVER (PARTITION BY content), 'kept', 'repeat')) AS verdict
    FROM judged_lines
    WHERE feed = 'export_lines'
)
SELECT verdict, count(*) AS line_count, count(amount) AS reported_lines, coalesce(fsum(amount), 0) AS reported_revenue,
       sum(if(verdict = 'kept', revenue, 0))::DOUBLE AS clean_revenue
FROM lines LEFT JOIN reported_lines USING (line_id)
GROUP BY verdict
