-- uses: judged_lines
WITH priced AS (
    SELECT DISTINCT content, date, customer_id, product_name, category, quantity, payment_method, city, order_status,
           (quantity::HUGEINT * (unit_price::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT
            * (10000 - discount::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT + 500000) // 1000000 AS cents
    FROM judged_lines
    WHERE feed = 'export_lines' AND coalesce(reasons, 'product_id') = 'product_id'
    OFFSET 0
), orders AS (
    SELECT * FROM priced WHERE cents < 1000000000000000000
), sums AS (
    SELECT section, label, sum(cents) AS cents, count(*) AS orders
    FROM (SELECT unnest(['category', 'top_products', 'top_cities', 'payment', 'status', 'months']) AS section,
                 unnest([category, product_name, city, payment_method, order_status, date[:7]]) AS label, cents
          FROM orders)
    GROUP BY ALL
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY if(section IN ('category', 'months'), 0, -cents), label) AS position,
       label, cents / 100 AS value,
       if(section IN ('payment', 'status', 'months'), orders, NULL) AS transaction_count,
       if(section = 'payment', (2 * cents + orders) // (2 * orders) / 100, NULL) AS avg_value
FROM sums
QUALIFY CASE WHEN section LIKE 'top%' THEN position <= 10 WHEN section = 'months' THEN position <= 12 ELSE true END
UNION ALL
SELECT 'totals', unnest(range(1, 8)),
       unnest(['revenue', 'transactions', 'units', 'avg_order_value', 'unique_products', 'unique_customers', 'unique_cities']),
       unnest([coalesce(sum(cents) / 100, 0), count(*), coalesce(sum(quantity), 0),
               coalesce((2 * sum(cents) + count(*)) // (2 * count(*)) / 100, 0),
               count(DISTINCT product_name), count(DISTINCT customer_id), count(DISTINCT city)]),
       NULL, NULL
FROM orders
