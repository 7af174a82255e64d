-- uses: journal_order_type_lines, journal_payments
WITH receipts AS (
    SELECT file_path, header_row, store_code, receipt_date,
           sum(net_amount) AS net, sum(tax_amt) AS tax
    FROM journal_order_type_lines
    WHERE receipt_date IS NOT NULL
    GROUP BY ALL
), tenders AS (
    SELECT DISTINCT file_path, header_row, payment_name, tender_amt AS amount,
           upper(payment_name) LIKE '%CASH%' AS is_cash
    FROM journal_payments
), valued AS (
    SELECT *, sum(amount) OVER receipt AS total, sum(if(is_cash, amount, 0)) OVER receipt AS cash,
           CASE WHEN is_cash THEN 0
                WHEN total = 0 THEN greatest(amount, 0)
                ELSE greatest((amount * total - tax * amount) / total, 0)
           END AS base
    FROM receipts JOIN tenders USING (file_path, header_row)
    WINDOW receipt AS (PARTITION BY file_path, header_row)
), named AS (
    SELECT file_path, header_row, store_code, receipt_date, payment_name, net,
           sum(CASE
               WHEN is_cash THEN if(cash > 0, greatest(net - bases, 0) * amount / cash, 0)
               WHEN bases > 0 AND (net < bases OR cash = 0) THEN base * greatest(net, 0) / bases
               ELSE base
           END) AS allocated
    FROM (SELECT *, sum(base) OVER (PARTITION BY file_path, header_row) AS bases FROM valued)
    GROUP BY ALL
)
SELECT store_code, receipt_date, payment_name,
       sum(allocated) AS payment_sales, count(*) AS receipts, sum(net) AS bill_sales
FROM named
GROUP BY ALL
