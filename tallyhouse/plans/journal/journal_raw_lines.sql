-- uses: owned_journal_rows
SELECT file_path, row_no, if(contains(upper(c[3]), '$DISC'), 'discount', 'item') AS line_type,
       header_row, receipt_no, c[1] AS item_no, c[3] AS item_name,
       if(line_type = 'item', v[6], 1) AS qty,
       if(line_type = 'item', v[9], 0) AS amount,
       if(line_type = 'item', 0, abs(v[9])) AS discount,
       v[10] AS tax_amt
FROM owned_journal_rows
WHERE width >= 10 AND regexp_full_match(c[1], '[A-Za-z0-9_]+')
  AND (c[18] = '' OR (is_number[18] AND v[18] = 0))
UNION ALL
SELECT file_path, row_no, 'tax', header_row, receipt_no, 'GST', 'GST 9%', 1, 0, 0, v[9]
FROM owned_journal_rows
WHERE kind = 'tax'
