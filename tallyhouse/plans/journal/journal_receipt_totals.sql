-- uses: owned_journal_rows, journal_payments
WITH valued AS (
    SELECT *, coalesce(
        nullif(v[9], 0),
        [v[n] FOR n IN range(1, 19) IF v[n] <> 0 AND NOT regexp_matches(c[n], '[A-Za-z%]')][1]
    ) AS charge
    FROM owned_journal_rows
    LEFT JOIN journal_payments USING (file_path, row_no, header_row, receipt_no)
)
SELECT file_path, header_row, receipt_no,
       coalesce(sum(charge) FILTER (kind = 'service'), 0)::DECIMAL(18, 4) AS service_charge,
       coalesce(
           arg_max(if(kind = 'total', v[8], tender_amt), row_no) FILTER (kind IN ('total', 'payment')), 0
       ) AS total_amount,
       arg_max(v[9], row_no) FILTER (kind = 'total') AS tax_amount,
       coalesce(arg_max(payment_name, row_no) FILTER (kind = 'payment'), 'UNKNOWN') AS payment_type,
       coalesce(arg_max(tender_amt, row_no) FILTER (kind = 'payment'), 0) AS payment_amount,
       coalesce(bool_or(kind = 'wastage'), false) AS is_wastage
FROM valued
GROUP BY ALL
