-- uses: clean_order_records
WITH ranked AS (
    SELECT customer_id, sum(revenue) AS spend, row_number() OVER best_first AS rank,
           sum(sum(revenue)) OVER best_first AS so_far, sum(sum(revenue)) OVER () AS everything
    FROM clean_order_records
    GROUP BY customer_id
    WINDOW best_first AS (ORDER BY sum(revenue) DESC, customer_id)
)
SELECT customer_id, spend::DOUBLE AS total_spend, rank, coalesce(so_far::DOUBLE / nullif(everything, 0), 0) AS cumulative_share,
       CASE WHEN so_far - spend < 0.8 * everything THEN 'A' WHEN so_far - spend < 0.95 * everything THEN 'B' ELSE 'C' END AS spend_class
FROM ranked
