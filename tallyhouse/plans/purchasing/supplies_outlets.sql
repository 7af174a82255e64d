-- The outlets that each supplies workbook lists in its Data sheet.
SELECT * FROM (
    SELECT file_path, saved_at, row_no,
           any_value(cell_text) FILTER (col_no = 2) AS brand,
           any_value(cell_text) FILTER (col_no = 3) AS place,
           any_value(cell_text) FILTER (col_no = 4) AS outlet,
           any_value(cell_text) FILTER (col_no = 5) AS full_name,
           any_value(cell_text) FILTER (col_no = 6) AS address,
           any_value(cell_text) FILTER (col_no = 7) AS day_text,
           any_value(cell_number) FILTER (col_no = 7) AS day_number
    FROM form_cells
    WHERE folder = 'supplies' AND sheet_name = 'Data' AND row_no >= 2
    GROUP BY ALL
)
WHERE brand <> '' AND place <> '' AND outlet <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY file_path, outlet)
