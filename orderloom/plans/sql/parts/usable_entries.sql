-- uses: catalog_entries
SELECT *, printf('P%04d', id) AS product_id,
       coalesce(try_cast(price::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, price) AS unit_price
FROM catalog_entries
WHERE id IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
