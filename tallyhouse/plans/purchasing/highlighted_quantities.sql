-- uses: dated_form_cells, dated_order_sheets
SELECT file_path, sheet_name, row_no, c.col_no,
       (
           SELECT cell_text FROM dated_form_cells b
           WHERE b.file_path = c.file_path AND b.sheet_name = c.sheet_name
             AND b.row_no = c.row_no AND b.col_no = 2
       ) AS product,
       coalesce(c.cell_number, try_cast(regexp_extract(c.cell_text, '^\d*\.?\d*$') AS DOUBLE)) AS qty,
       c.fill_rgb
FROM dated_order_sheets s
JOIN dated_form_cells c USING (file_path, sheet_name)
JOIN dated_form_cells unit USING (file_path, sheet_name, row_no)
WHERE s.folder = 'amendment' AND row_no BETWEEN header_row + 1 AND header_row + 49
  AND c.col_no BETWEEN 6 AND 12 AND unit.col_no = 5 AND unit.text <> '' AND qty <> 0
  AND (
      upper(c.fill_rgb) IN (
          'FFFF00', 'FF00FF00', 'FFD966', 'FFF200', 'FFEB9C',
          'FFE066', 'FFD700', 'FFE135', 'FFD800', 'FFE100'
      )
      OR regexp_full_match(upper(c.fill_rgb), 'FF[0-9A-F]{6}')
          AND try_cast('0x' || c.fill_rgb[3:4] AS INT) > 200
          AND try_cast('0x' || c.fill_rgb[5:6] AS INT) > 200
          AND try_cast('0x' || c.fill_rgb[7:8] AS INT) < 100
  )
