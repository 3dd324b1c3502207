-- uses: product_pairs
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY both_buyers DESC, other_product_id) AS rank,
       other_product_id, both_buyers, both_buyers / buyers AS confidence,
       both_buyers / buyers / (other_buyers / (SELECT count(DISTINCT customer_id) FROM clean_order_records)) AS lift
FROM product_pairs
WHERE both_buyers >= 2
QUALIFY rank <= 5
