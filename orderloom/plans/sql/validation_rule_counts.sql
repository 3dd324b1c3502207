-- uses: valid_records
WITH checked AS (
    SELECT record_id IN (SELECT record_id FROM valid_records) AS is_valid,
           [coalesce(NOT met, true) FOR met IN [
               transaction_id <> '', date <> '', customer_id <> '', product_id <> '', product_name <> '', category <> '',
               quantity >= 1, unit_price > 0 AND unit_price < 1e10, discount BETWEEN 0 AND 1, payment_method <> '',
               city <> '', state <> '', order_status <> '', coalesce(rating, 1) BETWEEN 1 AND 5]] AS broken
    FROM order_records
), faults AS (
    SELECT unnest(range(1, 16)) AS place, unnest(broken || [NOT is_valid AND NOT list_bool_or(broken)]) AS failed,
           len([fault FOR fault IN broken IF fault]) <= 1 AS alone
    FROM checked
), rules AS (
    SELECT unnest(range(1, 16)) AS place,
           unnest(['transaction_id', 'date', 'customer_id', 'product_id', 'product_name', 'category', 'quantity',
                   'unit_price', 'discount', 'payment_method', 'city', 'state', 'order_status', 'rating', 'revenue']) AS rule
)
SELECT rule, count(*) FILTER (failed) AS failed_rows, count(*) FILTER (failed AND alone) AS only_fault_rows,
       coalesce(avg(failed::INTEGER), 0) AS failed_share
FROM rules LEFT JOIN faults USING (place)
GROUP BY rule
