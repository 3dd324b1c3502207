-- uses: judged_lines
WITH lines AS (
    SELECT line_id, reasons, row_number() OVER (PARTITION BY content ORDER BY landed_at, line_id) AS sighting
    FROM judged_lines
    WHERE feed = 'export_lines'
), faults AS (
    SELECT file_name, reason, count(*) AS lines
    FROM (SELECT file_name, unnest(string_split(reasons, ',')) AS reason FROM judged_lines WHERE feed = 'export_lines')
    GROUP BY ALL
), files AS (
    SELECT file_name, count(sighting) AS data_lines, count(reasons) AS rejected,
           count(*) FILTER (reasons IS NULL AND sighting > 1) AS repeated,
           count(*) FILTER (reasons IS NULL AND sighting = 1) AS accepted
    FROM export_lines LEFT JOIN lines USING (line_id)
    GROUP BY file_name
)
SELECT *, if(data_lines = 0, 0, rejected / data_lines) AS reject_share,
       (SELECT first(reason ORDER BY lines DESC, reason) FROM faults WHERE faults.file_name = files.file_name) AS top_reason,
       rejected * 10 <= data_lines AS passed
FROM files
