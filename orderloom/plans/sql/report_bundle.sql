-- uses: full_sales_run
WITH labelled AS (
    SELECT unnest(['revenue_by_category', 'top_products', 'top_customers', 'revenue_by_city', 'revenue_by_state',
                   'payment_method_analysis', 'order_status_analysis', 'monthly_revenue', 'quantity_by_product']) AS report,
           unnest([category, product_name, customer_id, city, state,
                   payment_method, order_status, date[:7], product_name]) AS label,
           revenue, quantity
    FROM clean_export_lines
), sums AS (
    SELECT report, label, sum(if(report = 'quantity_by_product', quantity, revenue)) AS amount, count(*) AS orders
    FROM labelled
    GROUP BY ALL
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY
           if(report IN ('revenue_by_category', 'payment_method_analysis', 'monthly_revenue'), 0, -amount), label) AS position,
       label, amount::DOUBLE AS value,
       if(report IN ('payment_method_analysis', 'order_status_analysis', 'monthly_revenue'), orders, NULL) AS transaction_count,
       if(report = 'payment_method_analysis', ((amount * 200)::HUGEINT + orders) // (2 * orders) / 100, NULL) AS avg_transaction_value
FROM sums
QUALIFY position <= 10 OR report NOT IN ('top_products', 'top_customers')
UNION ALL
SELECT 'summary_statistics', unnest(range(1, 7)),
       unnest(['Total Transactions', 'Total Revenue ($)', 'Total Quantity Sold',
               'Average Order Value ($)', 'Unique Products', 'Unique Customers']),
       unnest([total_transactions, total_revenue, total_quantity, avg_order_value, unique_products, unique_customers]),
       NULL, NULL
FROM full_sales_run
