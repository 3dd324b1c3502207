-- uses: clean_order_records
WITH RECURSIVE everyone AS (
    SELECT count(DISTINCT customer_id) AS customers FROM clean_order_records
), needed AS (
    SELECT greatest(10, (customers + 99) // 100) FROM everyone
), products AS (
    SELECT product_id, list(DISTINCT customer_id) AS buyers
    FROM clean_order_records
    GROUP BY product_id
    HAVING len(buyers) >= (FROM needed)
), sets(product_ids, buyers) AS (
    SELECT [product_id], buyers FROM products
    UNION ALL
    SELECT list_append(product_ids, product_id), list_intersect(sets.buyers, products.buyers) AS shared
    FROM sets JOIN products ON product_id > product_ids[-1]
    WHERE len(shared) >= (FROM needed)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, len(buyers) AS customers, len(buyers) / (FROM everyone) AS support
FROM sets
