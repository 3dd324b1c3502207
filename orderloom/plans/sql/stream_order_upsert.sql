-- uses: order_upsert
SELECT * FROM order_upsert
