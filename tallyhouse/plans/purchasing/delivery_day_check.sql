-- uses: outlet_match_cascade, form_order_dates, delivery_rules
WITH ruled AS (
    SELECT file_path, sheet_name, outlet_code, order_date, has_date,
           coalesce(first(days ORDER BY rule_outlet = outlet_code DESC, row_id DESC), []) AS allowed_days
    FROM outlet_match_cascade
    JOIN form_order_dates USING (file_path, sheet_name)
    LEFT JOIN delivery_rules ON rule_supplier = upper(supplier) AND rule_outlet IN (outlet_code, 'ALL')
    GROUP BY ALL
)
SELECT * EXCLUDE (has_date),
       CASE WHEN NOT has_date THEN 'no_date'
            WHEN allowed_days = [] THEN 'no_rule'
            WHEN order_date IS NULL THEN 'unparseable'
            WHEN NOT list_contains(allowed_days, isodow(order_date) - 1) THEN 'wrong_day'
            ELSE 'ok'
       END AS status
FROM ruled
