WITH texts AS (
    SELECT column_name, value, count(*) AS times
    FROM order_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        transaction_id, date, customer_id, product_id, product_name, category, payment_method, city, state, order_status))
    GROUP BY column_name, value
), numbers AS (
    SELECT unnest(['quantity', 'unit_price', 'discount', 'rating']) AS column_name,
           unnest([quantity, unit_price, discount, rating]) AS value, unnest([quantity, 0, 0, 0]) AS digits
    FROM order_records
), profiles AS (
    SELECT column_name, sum(times) FILTER (value IS NULL) AS nulls, sum(times) FILTER (value = '') AS unusable,
           count(nullif(value, '')) AS kinds, max(length(nullif(value, ''))) AS max_length,
           first(value ORDER BY times DESC, value) FILTER (value <> '') AS top_value, max(times) FILTER (value <> '') AS top_count
    FROM texts
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(*) - count(value) AS nulls, count(*) FILTER (NOT isfinite(value)) AS unusable,
           count(DISTINCT (value, digits)) FILTER (isfinite(value)) AS kinds,
           min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
    FROM numbers
    GROUP BY column_name
)
SELECT column_name, coalesce(nulls, 0)::BIGINT AS null_count, coalesce(unusable, 0)::BIGINT AS unusable_count,
       coalesce(kinds, 0) AS distinct_count, min_value, max_value, max_length, top_value, top_count
FROM unnest(['transaction_id', 'date', 'customer_id', 'product_id', 'product_name', 'category', 'quantity',
             'unit_price', 'discount', 'payment_method', 'city', 'state', 'order_status', 'rating']) names(column_name)
LEFT JOIN profiles USING (column_name)
