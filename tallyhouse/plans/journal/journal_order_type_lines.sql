-- uses: journal_line_allocation, journal_current_receipts, stock_master_load
SELECT *, if(order_type IN ('TAKEAWAY', 'DELIVERY'), sub_total / 1.09, sub_total) AS net_amount
FROM (
    SELECT file_path, row_no, line_type, header_row, receipt_no, store_code, receipt_date, item_no,
           item_name, tax_amt, svc_amt, sub_total,
           CASE WHEN order_type IS NOT NULL THEN order_type
                WHEN svc_amt > 0 THEN 'DINE-IN'
                WHEN take_away_item = 'Y' THEN 'TAKEAWAY'
                WHEN terminal IN ('T004', 'T005', 'T006') THEN 'DINE-IN'
                WHEN terminal = 'T001' THEN 'TAKEAWAY'
                ELSE 'UNKNOWN'
           END AS order_type
    FROM journal_line_allocation
    JOIN journal_current_receipts USING (file_path, header_row)
    LEFT JOIN stock_master_load ON stock_code = item_no
)
