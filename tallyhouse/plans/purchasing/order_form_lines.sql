-- Walks down each sheet, row by row, carrying the header row of the block that is open.
-- uses: dated_form_cells
WITH RECURSIVE cells AS (
    SELECT * REPLACE (if(cell_number IS NULL, week_day, NULL) AS week_day)
    FROM dated_form_cells
    WHERE is_visible AND sheet_name NOT IN ('Sheet', 'Summary')
), sheet_rows AS (
    SELECT file_path, sheet_name, week_start, row_no,
           any_value(cell_text) FILTER (col_no = 2) AS product,
           coalesce(any_value(cell_text) FILTER (col_no = 3), '') AS product_alt,
           coalesce(bool_or(col_no = 2 AND text <> '' AND text NOT LIKE '=%'), false) AS is_named,
           coalesce(bool_or(col_no = 2 AND text ILIKE '%description%'), false)
               AND count(week_day) FILTER (col_no BETWEEN 6 AND 12) > 0 AS can_start,
           row_number() OVER (PARTITION BY file_path, sheet_name ORDER BY row_no) AS step
    FROM cells
    GROUP BY file_path, sheet_name, week_start, row_no
), walk AS (
    SELECT *, if(can_start, row_no, NULL) AS header_row FROM sheet_rows WHERE step = 1
    UNION ALL
    SELECT r.*, CASE
        WHEN w.header_row IS NOT NULL AND r.row_no = w.row_no + 1 AND r.is_named THEN w.header_row
        WHEN r.can_start THEN r.row_no
    END
    FROM walk w JOIN sheet_rows r
        ON r.file_path = w.file_path AND r.sheet_name = w.sheet_name AND r.step = w.step + 1
), winners AS (
    SELECT * FROM walk
    WHERE header_row < row_no AND product NOT ILIKE '%sub-total%'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY file_path, sheet_name, product, product_alt)
), days AS (
    SELECT file_path, sheet_name, row_no AS header_row, week_day AS delivery_date,
           min(col_no) AS col_no
    FROM cells
    WHERE col_no BETWEEN 6 AND 12 AND week_day IS NOT NULL
    GROUP BY ALL
)
SELECT file_path, sheet_name, product, product_alt, delivery_date, winners.week_start,
       coalesce(
           trunc(cell_number) + 0,
           try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE),
           0
       ) AS qty
FROM winners
JOIN days USING (file_path, sheet_name, header_row)
LEFT JOIN cells USING (file_path, sheet_name, row_no, col_no)
