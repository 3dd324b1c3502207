-- uses: report_bundle
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY if(ascending, value, b.position), label) AS position,
       label, value AS revenue, transaction_count,
       if(chart IN ('payment', 'status'),
          (2000 * transaction_count + sum(transaction_count) OVER whole) // (2 * sum(transaction_count) OVER whole) / 10,
          NULL) AS share_pct
FROM report_bundle b
JOIN (VALUES ('revenue_by_category', 'category', true), ('top_products', 'top_products', false),
             ('monthly_revenue', 'monthly', false), ('payment_method_analysis', 'payment', false),
             ('order_status_analysis', 'status', false), ('revenue_by_state', 'top_states', true)
     ) charts(report, chart, ascending) USING (report)
WHERE chart <> 'top_states' OR b.position <= 10
WINDOW whole AS (PARTITION BY chart)
