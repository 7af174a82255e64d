-- uses: supplier_order_packs, outlet_match_exact
SELECT typed_name, count(*) AS sheets
FROM supplier_order_packs JOIN outlet_match_exact USING (file_path, sheet_name)
WHERE match_kind = 'unknown'
GROUP BY ALL
