-- uses: screened_journal_receipts, journal_payments
SELECT receipt_no, receipt_date, file_path, header_row, load_date, store_code, terminal,
       total_amount, count(*) OVER (PARTITION BY receipt_no, receipt_date) AS copies
FROM screened_journal_receipts
WHERE status = 'kept' AND file_path IN (SELECT file_path FROM journal_payments)
QUALIFY row_number() OVER (
    PARTITION BY receipt_no, receipt_date ORDER BY load_date DESC, file_path DESC, header_row DESC
) = 1
