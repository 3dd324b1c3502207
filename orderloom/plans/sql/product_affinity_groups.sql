-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT product_id, other_product_id
    FROM product_pairs
    WHERE both_buyers >= 3 AND both_buyers * 100 >= 15 * (buyers + other_buyers - both_buyers)
), reach(origin, product_id) AS (
    SELECT product_id, product_id FROM clean_order_records
    UNION
    SELECT origin, other_product_id FROM reach JOIN links USING (product_id)
)
SELECT origin AS product_id, min(reach.product_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = origin) AS link_count
FROM reach
GROUP BY origin
