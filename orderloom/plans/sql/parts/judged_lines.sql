-- uses: parsed_lines
WITH checked AS (
    SELECT *, CASE WHEN field_count <> 14 THEN 'field_count' ELSE concat_ws(',',
               if(transaction_id <> '', NULL, 'transaction_id'), if(date <> '', NULL, 'date'),
               if(customer_id <> '', NULL, 'customer_id'), if(product_id <> '', NULL, 'product_id'),
               if(product_name <> '', NULL, 'product_name'), if(category <> '', NULL, 'category'),
               if(quantity >= 1, NULL, 'quantity'), if(unit_price > 0 AND unit_price < 1e10, NULL, 'unit_price'),
               if(discount BETWEEN 0 AND 1, NULL, 'discount'), if(payment_method <> '', NULL, 'payment_method'),
               if(city <> '', NULL, 'city'), if(state <> '', NULL, 'state'),
               if(order_status <> '', NULL, 'order_status'), if(coalesce(rating, 1) BETWEEN 1 AND 5, NULL, 'rating'))
           END AS faults
    FROM parsed_lines
), priced AS (
    SELECT *, CASE WHEN faults = '' THEN
               (quantity::HUGEINT * (unit_price::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT
                * (10000 - discount::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT + 500000) // 1000000
           END AS cents
    FROM checked
)
SELECT * EXCLUDE (faults, cents), (try_cast(cents AS DECIMAL(18, 0))::DECIMAL(24, 0) * 0.01)::DECIMAL(18, 2) AS revenue,
       CASE WHEN faults <> '' THEN faults WHEN revenue IS NULL THEN 'revenue' END AS reasons,
       (transaction_id, date, customer_id, product_id, product_name, category, quantity, unit_price,
        discount, payment_method, city, state, order_status, rating) AS content
FROM priced
