-- Every journal receipt with its header, totals, status and load date.
-- uses: journal_receipt_headers, journal_receipt_totals, journal_receipt_screening
SELECT *
FROM journal_receipt_headers
JOIN journal_receipt_totals USING (file_path, header_row, receipt_no)
JOIN journal_receipt_screening USING (file_path, header_row, receipt_no)
JOIN (SELECT DISTINCT file_path, load_date FROM journal_rows) USING (file_path)
