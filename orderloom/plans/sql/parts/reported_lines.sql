-- uses: quoted_lines
SELECT line_id, coalesce(fields[6], '') AS category, coalesce(fields[12], '') AS state,
       numbers[7] * numbers[8] * (1 - CASE WHEN coalesce(texts[9], '') = '' THEN 0 ELSE numbers[9] END) AS amount
FROM quoted_lines
WHERE fields[2] <> '' AND amount IS NOT NULL
