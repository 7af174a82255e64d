-- The rows that belong to a receipt, with columns A to R as texts (c) and as values (v).
WITH padded AS (
    SELECT *, [coalesce(cells[n], '') FOR n IN range(1, 19)] AS c,
           nullif(regexp_extract(cells[1], '^[0-9]+-[A-Z][0-9]+'), '') AS opened
    FROM journal_rows
)
SELECT file_path, row_no, load_date, len(cells) AS width, is_number, c,
       [coalesce(try_cast(regexp_replace(x, '[^0-9.-]', '', 'g') AS DECIMAL(18, 4)), 0) FOR x IN c] AS v,
       max(row_no) FILTER (opened IS NOT NULL) OVER above AS header_row,
       last_value(opened IGNORE NULLS) OVER above AS receipt_no,
       CASE
           WHEN upper(c[3]) LIKE '%SERVICE CHARGE%' THEN 'service'
           WHEN upper(c[3]) LIKE '%GST%' THEN 'tax'
           WHEN regexp_matches(upper(c[3]), 'VISA|MASTER|AMEX|CASH|UNIONPAY|NETS|DBS|MAX|GRAB|VOUCHER')
               THEN 'payment'
           WHEN upper(c[2]) LIKE '%WASTAGE%' THEN 'wastage'
           WHEN upper(c[7]) LIKE '%RCP. AMOUNT%' THEN 'total'
       END AS kind
FROM padded
WINDOW above AS (PARTITION BY file_path ORDER BY row_no)
QUALIFY header_row IS NOT NULL
