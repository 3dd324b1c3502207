-- uses: rejected_lines, quoted_orders
SELECT * FROM quoted_orders SEMI JOIN rejected_lines USING (line_id)
