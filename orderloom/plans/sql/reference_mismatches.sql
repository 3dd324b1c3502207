-- uses: clean_order_records
SELECT record_id, 'unknown_product' AS problem, product_id AS found, NULL AS expected
FROM clean_order_records ANTI JOIN product_list USING (product_id)
UNION ALL
SELECT record_id, 'product_name', o.product_name, p.product_name
FROM clean_order_records o JOIN product_list p USING (product_id)
WHERE o.product_name <> p.product_name
UNION ALL
SELECT record_id, 'category', o.category, p.category
FROM clean_order_records o JOIN product_list p USING (product_id)
WHERE o.category <> p.category
UNION ALL
SELECT record_id, 'unknown_city', city, NULL FROM clean_order_records ANTI JOIN city_list USING (city)
UNION ALL
SELECT record_id, 'state', o.state, min(c.state)
FROM clean_order_records o JOIN city_list c USING (city)
GROUP BY record_id, o.state
HAVING bool_and(o.state <> c.state)
