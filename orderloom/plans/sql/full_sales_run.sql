-- uses: judged_lines, clean_export_lines
SELECT (SELECT count(*) FROM judged_lines WHERE feed = 'export_lines') AS raw_rows,
       (SELECT count(*) FROM judged_lines WHERE feed = 'export_lines' AND reasons IS NULL) AS valid_rows,
       count(*) AS total_transactions,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(((sum(revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100, 0) AS avg_order_value,
       count(DISTINCT product_name) AS unique_products,
       count(DISTINCT customer_id) AS unique_customers
FROM clean_export_lines
