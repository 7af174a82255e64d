WITH texts AS (
    SELECT file_path, row_no, regexp_extract(cells[1], '^[0-9]+-[A-Z][0-9]+') AS receipt_no,
           [trim(cells[n], :space) FOR n IN range(1, len(cells) + 1) IF NOT is_number[n]] AS texts
    FROM journal_rows
), scanned AS (
    SELECT h.file_path, h.row_no AS header_row, h.receipt_no,
           list_concat(h.texts, coalesce(n.texts, [])) AS texts
    FROM texts h LEFT JOIN texts n ON n.file_path = h.file_path AND n.row_no = h.row_no + 1
    WHERE h.receipt_no <> ''
), dated AS (
    SELECT *, list_any_value([
        try_strptime(split_part(t, ' ', 1), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
        FOR t IN texts IF regexp_matches(t, '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( |$)')
    ]) AS receipt_date
    FROM scanned
)
SELECT file_path, header_row, receipt_no, split_part(receipt_no, '-', 1) AS store_code, receipt_date,
       coalesce(
           list_any_value([nullif(regexp_extract(t, '\d\d?:\d\d:\d\d'), '') FOR t IN texts]),
           if(receipt_date IS NULL, '', '00:00:00')
       ) AS receipt_time,
       coalesce(list_any_value([nullif(regexp_extract(upper(t), 'T\d{3}'), '') FOR t IN texts]), '')
           AS terminal,
       coalesce([t FOR t IN texts IF regexp_full_match(t, '\d{3,}')][1], '') AS cashier
FROM dated
