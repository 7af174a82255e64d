-- uses: dated_form_cells, form_sheets
WITH grid AS (
    SELECT * FROM dated_form_cells WHERE col_no BETWEEN 6 AND 12
), date_rows AS (
    SELECT file_path, sheet_name, row_no + 1 AS row_no
    FROM grid
    GROUP BY file_path, sheet_name, grid.row_no
    HAVING bool_or(text = 'Mon')
       AND count(DISTINCT text) FILTER (text IN ('Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')) >= 2
), scans AS (
    SELECT file_path, sheet_name, d.row_no,
           first(below.cell_number IS NOT NULL ORDER BY below.row_no, col_no) AS is_ordered
    FROM date_rows
    JOIN grid d USING (file_path, sheet_name, row_no)
    JOIN grid below USING (file_path, sheet_name, col_no)
    WHERE d.week_day IS NOT NULL AND below.row_no BETWEEN d.row_no + 1 AND d.row_no + 29
      AND (below.cell_number > 0 OR below.cell_time::DATE > below.week_start + 6)
    GROUP BY ALL
)
SELECT file_path, sheet_name, folder, week_start, outlet,
       coalesce(bool_or(is_ordered), false) AS has_order
FROM form_sheets LEFT JOIN scans USING (file_path, sheet_name)
WHERE is_visible
GROUP BY ALL
