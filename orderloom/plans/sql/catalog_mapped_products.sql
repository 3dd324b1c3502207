-- uses: usable_entries
SELECT product_id, replace(title, ',', '') AS product_name,
       coalesce(array_to_string([upper(run[1]) || lower(run[2:])
                                 FOR run IN regexp_extract_all(category, '[\p{Ll}\p{Lu}\p{Lt}]+|[^\p{Ll}\p{Lu}\p{Lt}]+')], ''), '') AS category,
       unit_price, rating
FROM usable_entries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
