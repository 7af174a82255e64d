-- uses: dated_form_cells, form_sheets
WITH total_rows AS (
    SELECT * FROM dated_form_cells
    WHERE col_no = 5 AND (text ILIKE '%total%' OR text ILIKE '%no. of cartons%')
), quantities AS (
    SELECT * FROM dated_form_cells ANTI JOIN total_rows USING (file_path, sheet_name, row_no)
    WHERE cell_number > 0
), headers AS (
    SELECT file_path, sheet_name, min(d.row_no) AS header_row
    FROM dated_form_cells d JOIN quantities q USING (file_path, sheet_name, col_no)
    WHERE d.week_day IS NOT NULL AND col_no BETWEEN 6 AND 12 AND d.row_no BETWEEN 1 AND 150
      AND q.row_no BETWEEN d.row_no + 1 AND d.row_no + 99
    GROUP BY ALL
)
SELECT file_path, sheet_name, folder, week_start, header_row, header_row IS NOT NULL AS has_order
FROM form_sheets LEFT JOIN headers USING (file_path, sheet_name)
WHERE is_visible
