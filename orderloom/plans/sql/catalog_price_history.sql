-- uses: usable_entries
WITH changes AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY id ORDER BY fetched_at, page_id, position) AS changed
    FROM usable_entries
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY fetched_at, page_id, position) AS period_no FROM changes
)
SELECT product_id, period_no, unit_price, lag(unit_price) OVER history AS previous_price,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER history AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY product_id, period_no, unit_price
WINDOW history AS (PARTITION BY product_id ORDER BY period_no)
