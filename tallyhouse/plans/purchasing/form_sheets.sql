-- Every order form sheet, hidden or not, with its heading cells and its size.
SELECT file_path, sheet_name, folder, week_start, saved_at, sheet_no, is_visible,
       trim(sheet_name, :space) AS supplier,
       trim(split_part(file_name, if(contains(file_name, '_'), '_', '.'), 1), :space) AS outlet,
       regexp_replace(file_name, '\.[^.]*$', '') AS entry_name,
       any_value(cell_text) FILTER (row_no = 5 AND col_no = 6) AS typed_name,
       any_value(cell_text) FILTER (row_no = 6 AND col_no = 6) AS form_address,
       any_value(trim(cell_text, :space)) FILTER (row_no = 8 AND col_no = 6) AS date_text,
       any_value(cell_number) FILTER (row_no = 8 AND col_no = 6) AS date_number,
       any_value(cell_time) FILTER (row_no = 8 AND col_no = 6) AS date_time,
       count(*) FILTER (upper(fill_rgb) IN ('FFFFFF00', 'FFFF00')) AS yellow_cells,
       count(*) AS cell_count
FROM (SELECT *, split_part(file_path, '/', -1) AS file_name FROM form_cells)
WHERE folder <> 'supplies'
GROUP BY ALL
