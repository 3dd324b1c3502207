-- uses: report_bundle
WITH points AS (
    SELECT *, round(value * 100)::HUGEINT AS cents, sum(round(value * 100)::HUGEINT) OVER (PARTITION BY panel) AS all_cents
    FROM report_bundle
    JOIN (VALUES ('revenue_by_category', 'category', true), ('top_products', 'top_products', true),
                 ('monthly_revenue', 'monthly', false), ('payment_method_analysis', 'payment', false),
                 ('order_status_analysis', 'status', false), ('revenue_by_state', 'top_states', true)
         ) panels(report, panel, ascending) USING (report)
    WHERE panel <> 'top_states' OR position <= 15
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY if(ascending, p.value, p.position), label) AS position,
       label, if(panel = 'status', transaction_count, p.value) AS value,
       if(panel = 'payment', coalesce((2000 * cents + all_cents) // nullif(2 * all_cents, 0) / 10, 0), NULL) AS share_pct
FROM points p
UNION ALL
SELECT 'kpi', unnest(range(1, 6)),
       unnest(['Total Revenue', 'Transactions', 'Avg Order Value', 'Unique Products', 'Unique Customers']),
       unnest([total_revenue, total_transactions, avg_order_value, unique_products, unique_customers]), NULL
FROM full_sales_run
