-- uses: supplier_order_packs, dated_form_cells, form_sheets
WITH date_rows AS (
    SELECT file_path, sheet_name
    FROM dated_form_cells
    WHERE folder = 'late' AND row_no BETWEEN 1 AND 30
    GROUP BY file_path, sheet_name, row_no
    HAVING bool_or(regexp_full_match(text, '\d\d?-[A-Za-z]{3,}'))
       AND bool_or(week_day IS NOT NULL AND cell_time IS NULL)
), late AS (
    SELECT * FROM form_sheets SEMI JOIN date_rows USING (file_path, sheet_name)
    QUALIFY row_number() OVER (
        PARTITION BY week_start, supplier, outlet ORDER BY saved_at DESC, file_path DESC, sheet_no DESC
    ) = 1
)
SELECT week_start, supplier, outlet,
       CASE WHEN late.file_path IS NULL THEN 'weekly'
            WHEN packed.file_path IS NULL THEN 'added'
            ELSE 'replaced'
       END AS origin,
       coalesce(late.file_path, packed.file_path) AS file_path,
       coalesce(late.cell_count, packed.cell_count) AS cell_count
FROM supplier_order_packs packed FULL JOIN late USING (week_start, supplier, outlet)
