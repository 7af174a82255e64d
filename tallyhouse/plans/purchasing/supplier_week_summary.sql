-- uses: supplier_order_packs, order_form_lines, typed_outlet_names
WITH grid AS (
    SELECT week_start, supplier, product, product_alt, outlet, false AS is_total,
           coalesce(typed_name, outlet) AS full_name,
           sum(qty) FILTER (isodow(delivery_date) = 1) AS qty_mon,
           sum(qty) FILTER (isodow(delivery_date) = 2) AS qty_tue,
           sum(qty) FILTER (isodow(delivery_date) = 3) AS qty_wed,
           sum(qty) FILTER (isodow(delivery_date) = 4) AS qty_thu,
           sum(qty) FILTER (isodow(delivery_date) = 5) AS qty_fri,
           sum(qty) FILTER (isodow(delivery_date) = 6) AS qty_sat,
           sum(qty) FILTER (isodow(delivery_date) = 7) AS qty_sun,
           bool_or(qty <> 0) AS is_ordered
    FROM supplier_order_packs
    JOIN order_form_lines USING (file_path, sheet_name, week_start)
    JOIN typed_outlet_names USING (file_path, sheet_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_ordered) FROM grid WHERE is_ordered
UNION ALL
SELECT week_start, supplier, product, product_alt, 'TOTAL', true, NULL, sum(COLUMNS('^qty_'))
FROM grid
GROUP BY week_start, supplier, product, product_alt
