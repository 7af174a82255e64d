-- uses: form_sheets
SELECT file_path, sheet_name, week_start, supplier,
       supplier || '_Amendment_' || week(week_start) AS pack_name, entry_name, yellow_cells, cell_count
FROM form_sheets
WHERE folder = 'amendment' AND is_visible AND yellow_cells > 0
