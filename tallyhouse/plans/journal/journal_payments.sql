-- uses: owned_journal_rows, journal_receipt_headers
SELECT file_path, row_no, header_row, receipt_no, receipt_date,
       trim(split_part(c[3], ':', 1), :space) AS payment_name,
       coalesce(list_any_value([
           try_cast(
               if(is_number[n], c[n], regexp_extract(replace(c[n], ',', ''), '[0-9.]+'))
               AS DECIMAL(18, 4)
           )
           FOR n IN range(3, 19)
       ]), 0) AS tender_amt
FROM owned_journal_rows JOIN journal_receipt_headers USING (file_path, header_row, receipt_no)
WHERE kind = 'payment'
