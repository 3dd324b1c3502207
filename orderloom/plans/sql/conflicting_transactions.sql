-- uses: clean_order_records
SELECT transaction_id, count(*) AS versions,
       array_to_string(list_where(
           ['date', 'customer_id', 'product_id', 'product_name', 'category', 'quantity', 'unit_price', 'discount',
            'payment_method', 'city', 'state', 'order_status', 'rating'],
           [kinds > 1 FOR kinds IN [
               count(DISTINCT date), count(DISTINCT customer_id), count(DISTINCT product_id), count(DISTINCT product_name),
               count(DISTINCT category), count(DISTINCT quantity), count(DISTINCT unit_price), count(DISTINCT discount),
               count(DISTINCT payment_method), count(DISTINCT city), count(DISTINCT state), count(DISTINCT order_status),
               count(DISTINCT coalesce(rating, 0))]]), ',') AS differing_columns,
       min(revenue)::DOUBLE AS min_revenue, max(revenue)::DOUBLE AS max_revenue,
       last(record_id ORDER BY received_at, record_id) AS latest_record_id,
       (sum(revenue) - last(revenue ORDER BY received_at, record_id))::DOUBLE AS overcounted_revenue
FROM clean_order_records
GROUP BY transaction_id
HAVING versions > 1
