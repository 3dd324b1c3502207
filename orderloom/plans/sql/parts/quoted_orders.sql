-- uses: quoted_lines
WITH typed AS (
    SELECT line_id, texts[1] AS transaction_id, texts[2] AS date, texts[3] AS customer_id, texts[4] AS product_id,
           texts[5] AS product_name, texts[6] AS category,
           CASE WHEN regexp_full_match(texts[7], '[+-]?[0-9]+') THEN try_cast(texts[7] AS BIGINT) END AS quantity,
           numbers[8] AS unit_price, CASE WHEN texts[9] = '' THEN 0 ELSE numbers[9] END AS discount,
           texts[10] AS payment_method, texts[11] AS city, texts[12] AS state, texts[13] AS order_status,
           numbers[14] AS rating
    FROM quoted_lines
    WHERE len(fields) = 14 AND NOT list_contains(texts[1:6] || texts[10:13], '')
), priced AS (
    SELECT *, CASE WHEN quantity >= 1 AND unit_price > 0 AND unit_price < 1e10 AND discount BETWEEN 0 AND 1
                        AND coalesce(rating, 1) BETWEEN 1 AND 5
              THEN (quantity::HUGEINT * (unit_price::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT
                    * (10000 - discount::VARCHAR::DECIMAL(24, 4) * 10000)::HUGEINT + 500000) // 1000000 END AS cents
    FROM typed
)
SELECT * EXCLUDE (cents), (try_cast(cents AS DECIMAL(18, 0))::DECIMAL(24, 0) * 0.01)::DECIMAL(18, 2) AS revenue
FROM priced
WHERE revenue IS NOT NULL
