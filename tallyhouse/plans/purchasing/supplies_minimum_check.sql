-- uses: supplies_outlets, supplies_order_lines
WITH orders AS (
    SELECT file_path, outlet, unnest(['Tovrin', 'Quelbo', 'Ulmara']) AS supplier,
           unnest([3, 40, 46]) AS rows_above, brand
    FROM supplies_outlets
), totals AS (
    SELECT o.file_path, outlet, supplier, brand,
           round(coalesce(sum(amount), 0), 6) AS amount, coalesce(sum(cell_number), 0) AS cartons,
           CASE WHEN supplier = 'Quelbo' THEN 2
                WHEN supplier = 'Ulmara' THEN 80
                WHEN brand IN ('Dine-In', 'Kitchen') THEN 150
                WHEN brand = 'Kiosk' THEN 100
           END AS minimum
    FROM orders o
    LEFT JOIN supplies_order_lines USING (file_path, outlet, supplier, brand)
    LEFT JOIN form_cells c ON c.file_path = o.file_path AND sheet_name = outlet
        AND col_no = 12 AND row_no = rows_above + item_pos
    GROUP BY ALL
)
SELECT * EXCLUDE (measure),
       CASE WHEN measure < minimum AND (measure > 0 OR supplier = 'Tovrin') THEN 'below'
            WHEN measure > 0 THEN 'met'
            ELSE 'no_order'
       END AS status
FROM (SELECT *, if(supplier = 'Quelbo', cartons, amount) AS measure FROM totals)
