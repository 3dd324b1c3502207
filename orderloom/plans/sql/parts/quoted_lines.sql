WITH split AS (
    SELECT line_id,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM export_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
)
SELECT *,
       [regexp_replace(field, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') FOR field IN fields] AS texts,
       [CASE WHEN regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(piece AS DOUBLE)) THEN try_cast(piece AS DOUBLE) END
        FOR piece IN texts] AS numbers
FROM split
