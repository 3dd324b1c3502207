-- uses: clean_order_records
SELECT unnest(['Total Transactions', 'Total Revenue ($)', 'Total Quantity Sold',
               'Average Order Value ($)', 'Unique Products', 'Unique Customers']) AS metric,
       unnest([count(*), coalesce(sum(revenue), 0)::DOUBLE, coalesce(sum(quantity), 0),
               coalesce(((sum(revenue) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100, 0),
               count(DISTINCT product_name), count(DISTINCT customer_id)]) AS value
FROM clean_order_records
