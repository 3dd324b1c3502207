WITH priced AS (
    SELECT DISTINCT *, CASE WHEN date <> '' AND customer_id <> '' AND product_id <> '' AND product_name <> ''
           AND category <> '' AND payment_method <> '' AND city <> '' AND state <> '' AND order_status <> ''
           AND quantity >= 1 AND unit_price > 0 AND unit_price < 1e10 AND discount BETWEEN 0 AND 1
           AND coalesce(rating, 1) BETWEEN 1 AND 5
           THEN (quantity::HUGEINT * (unit_price::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT
                 * (10000 - discount::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT + 500000) // 1000000 END AS cents
    FROM order_updates
    WHERE transaction_id <> ''
)
SELECT * EXCLUDE (cents), (try_cast(cents AS DECIMAL(18, 0))::DECIMAL(24, 0) * 0.01)::DECIMAL(18, 2) AS revenue
FROM priced
WHERE is_deleted OR revenue IS NOT NULL
