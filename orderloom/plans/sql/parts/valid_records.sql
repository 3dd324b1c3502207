WITH priced AS (
    SELECT *, (quantity::HUGEINT * (try_cast(unit_price::VARCHAR AS DECIMAL(15, 4))::DECIMAL(24, 4) * 10000)::HUGEINT
               * (10000 - try_cast(discount::VARCHAR AS DECIMAL(5, 4))::DECIMAL(24, 4) * 10000)::HUGEINT
               + 500000) // 1000000 AS cents
    FROM order_records
    WHERE transaction_id <> '' AND date <> '' AND customer_id <> '' AND product_id <> '' AND product_name <> ''
      AND category <> '' AND payment_method <> '' AND city <> '' AND state <> '' AND order_status <> ''
      AND quantity >= 1 AND unit_price > 0 AND unit_price < 1e10 AND discount BETWEEN 0 AND 1
      AND coalesce(rating, 1) BETWEEN 1 AND 5
)
SELECT * EXCLUDE (cents), (try_cast(cents AS DECIMAL(18, 0))::DECIMAL(24, 0) * 0.01)::DECIMAL(18, 2) AS revenue
FROM priced
WHERE revenue IS NOT NULL
