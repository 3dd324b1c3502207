WITH both_feeds AS (
    SELECT * FROM export_lines UNION ALL SELECT * FROM catalog_lines
), valid_lines AS (
    -- of both_feeds AS export_lines: quoted_orders
), distinct_orders AS (
    SELECT DISTINCT * EXCLUDE (line_id) FROM valid_lines
)
SELECT * FROM (
    -- of distinct_orders AS clean_export_lines: report_bundle
)
