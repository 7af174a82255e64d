-- uses: owned_journal_rows, journal_raw_lines, journal_receipt_totals
WITH marks AS (
    SELECT file_path, header_row,
           bool_or(list_bool_or([x ILIKE '%TRANVOID%' OR trim(x, :space) ILIKE 'VOID' FOR x IN c]))
               AS is_void,
           bool_or(trim(c[6], :space) ILIKE 'TERM T00%') AS is_test
    FROM owned_journal_rows
    GROUP BY ALL
), lines AS (
    SELECT file_path, header_row, count(*) AS lines,
           bool_or(line_type <> 'tax' AND item_name ILIKE '%STAFF%') AS is_staff
    FROM journal_raw_lines
    GROUP BY ALL
)
SELECT file_path, header_row, receipt_no, coalesce(lines, 0) AS line_count,
       CASE WHEN lines IS NULL THEN 'empty'
            WHEN is_void THEN 'void'
            WHEN is_test THEN 'terminal'
            WHEN is_staff AND total_amount = 0 THEN 'staff'
            ELSE 'kept'
       END AS status
FROM journal_receipt_totals
JOIN marks USING (file_path, header_row)
LEFT JOIN lines USING (file_path, header_row)
