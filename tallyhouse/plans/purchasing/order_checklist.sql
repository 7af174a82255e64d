-- uses: supplier_order_packs, purchasing_config_load, outlet_match_exact
-- uses: form_order_dates, delivery_rules
WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT week_start) FROM supplier_order_packs)) AS week_start, supplier
    FROM (SELECT DISTINCT name AS supplier FROM purchasing_config_load WHERE dimension = 'contact')
), sheets AS (
    SELECT e.*, p.outlet, file_path, sheet_name, outlet_code, has_date, order_date,
           match_kind IN ('exact', 'retry') AS is_covered,
           first(days ORDER BY rule_outlet = outlet_code DESC, row_id DESC) AS allowed
    FROM expected e
    JOIN supplier_order_packs p ON p.week_start = e.week_start
        AND translate(lower(p.supplier), :space, '') = translate(lower(e.supplier), :space, '')
    JOIN outlet_match_exact USING (file_path, sheet_name)
    JOIN form_order_dates USING (file_path, sheet_name)
    LEFT JOIN delivery_rules
        ON rule_supplier = upper(p.supplier) AND rule_outlet IN (outlet_code, 'ALL')
    GROUP BY ALL
)
SELECT week_start, supplier, if(is_covered, outlet_code, outlet) AS outlet, file_path, sheet_name,
       if(is_covered, 'covered', 'unidentified') AS status,
       is_covered AND upper(sheets.outlet) <> outlet_code AS name_mismatch,
       is_covered AND has_date AND coalesce(len(allowed), 0) > 0
           AND NOT coalesce(list_contains(allowed, isodow(order_date) - 1), false) AS bad_date
FROM sheets
UNION ALL
SELECT week_start, supplier, '-', NULL, NULL, 'no_file', false, false
FROM expected ANTI JOIN sheets USING (week_start, supplier)
UNION ALL
SELECT week_start, supplier, detail, NULL, NULL,
       if(bool_or(is_covered AND upper(outlet) = detail), 'misfiled', 'missing'), false, false
FROM sheets JOIN purchasing_config_load ON dimension = 'required' AND name = upper(supplier)
GROUP BY week_start, supplier, detail
HAVING NOT bool_or(is_covered AND outlet_code = detail)
