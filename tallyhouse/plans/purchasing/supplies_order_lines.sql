-- uses: supplies_outlets
WITH bands(supplier, first_row, last_row) AS (
    VALUES ('Tovrin', 4, 37), ('Quelbo', 41, 43), ('Ulmara', 47, 64)
), numbers AS (
    SELECT *, coalesce(
        cell_number,
        try_cast(regexp_extract(trim(cell_text, :space), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
    ) AS number
    FROM form_cells
)
SELECT o.file_path, outlet, supplier, (q.row_no - first_row + 1)::INT AS item_pos, brand,
       q.number AS qty, p.number AS price, coalesce(q.number * p.number, 0) AS amount
FROM supplies_outlets o
JOIN numbers q ON q.file_path = o.file_path AND q.sheet_name = outlet AND q.col_no = 12
JOIN bands ON q.row_no BETWEEN first_row AND last_row
LEFT JOIN numbers p ON p.file_path = o.file_path AND p.sheet_name = supplier
    AND p.col_no = 4 AND p.row_no = 12 + q.row_no - first_row
WHERE q.number <> 0
