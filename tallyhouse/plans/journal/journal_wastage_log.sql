-- uses: screened_journal_receipts
SELECT file_path, header_row, receipt_no, store_code, receipt_date, receipt_time,
       total_amount AS amount
FROM screened_journal_receipts
WHERE is_wastage
