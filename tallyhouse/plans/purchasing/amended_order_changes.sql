-- uses: amendment_packs, form_sheets, supplier_order_packs, order_form_lines
WITH amendments AS (
    SELECT * FROM form_sheets SEMI JOIN amendment_packs USING (file_path, sheet_name)
    QUALIFY row_number() OVER (
        PARTITION BY week_start, supplier, outlet ORDER BY saved_at DESC, file_path DESC, sheet_no DESC
    ) = 1
), amended AS (
    SELECT * FROM amendments JOIN order_form_lines USING (file_path, sheet_name, week_start)
), packed AS (
    SELECT * FROM supplier_order_packs
    JOIN order_form_lines USING (file_path, sheet_name, week_start)
    SEMI JOIN amendments USING (week_start, supplier, outlet)
)
SELECT week_start, supplier, outlet, product, product_alt, delivery_date,
       coalesce(packed.qty, 0) AS old_qty, coalesce(amended.qty, 0) AS new_qty,
       CASE WHEN old_qty = 0 THEN 'added' WHEN new_qty = 0 THEN 'removed' ELSE 'changed' END
           AS change_kind
FROM packed
FULL JOIN amended USING (week_start, supplier, outlet, product, product_alt, delivery_date)
WHERE old_qty <> new_qty
