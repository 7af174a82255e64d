-- uses: weekday_order_sheets, form_sheets
SELECT week_start, supplier, outlet, supplier || '_Week_' || week(week_start) AS pack_name,
       file_path, sheet_name, cell_count
FROM form_sheets JOIN weekday_order_sheets USING (file_path, sheet_name, folder, week_start, outlet)
WHERE has_order AND folder = 'weekly'
QUALIFY row_number() OVER (
    PARTITION BY week_start, supplier, outlet ORDER BY saved_at DESC, file_path DESC, sheet_no DESC
) = 1
