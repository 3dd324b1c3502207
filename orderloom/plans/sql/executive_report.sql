-- uses: reported_lines
WITH amounts AS (
    SELECT category, state,
           if(abs(amount) < 1e17, amount::VARCHAR, amount::HUGEINT::VARCHAR)::DECIMAL(38, 10) AS amount
    FROM reported_lines
), sums AS (
    SELECT 'categories' AS section, category AS label, sum(amount)::VARCHAR::DOUBLE AS value FROM amounts GROUP BY ALL
    UNION ALL
    SELECT 'states', state, sum(amount)::VARCHAR::DOUBLE FROM amounts GROUP BY ALL
), totals AS (
    SELECT count(*) AS lines, coalesce(sum(amount), 0)::VARCHAR::DOUBLE AS value FROM amounts
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY value DESC, label) AS position, label, value,
       format('- **{}**: ${:,.2f}', label, value) AS bullet
FROM sums
QUALIFY position <= 5
UNION ALL
SELECT 'summary', 1, 'Total Valid Transactions', lines, format('- **Total Valid Transactions:** {:,}', lines) FROM totals
UNION ALL
SELECT 'summary', 2, 'Total Revenue', value, format('- **Total Revenue:** ${:,.2f}', value) FROM totals
