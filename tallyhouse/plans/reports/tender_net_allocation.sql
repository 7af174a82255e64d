-- uses: report_receipts, clean_tenders
WITH tenders AS (
    SELECT r.*, coalesce(nullif(payment_name, ''), 'UNKNOWN') AS name,
           upper(name) LIKE '%CASH%' AS is_cash, coalesce(tender_amt, 0) AS amount
    FROM report_receipts r
    JOIN clean_tenders USING (source_database, store_name, sales_no, business_date)
), valued AS (
    SELECT *, sum(amount) OVER receipt AS total, sum(if(is_cash, amount, 0)) OVER receipt AS cash,
           CASE WHEN is_cash THEN 0
                WHEN total = 0 THEN greatest(amount, 0)
                ELSE greatest((amount * total - receipt_tax * amount) / total, 0)
           END AS base
    FROM tenders
    WINDOW receipt AS (PARTITION BY source_database, store_name, sales_no, business_date)
), based AS (
    SELECT *, sum(base) OVER (PARTITION BY source_database, store_name, sales_no, business_date) AS bases
    FROM valued
)
SELECT source_database, store_name, sales_no, business_date, name AS payment_name,
       sum(CASE
           WHEN is_cash THEN if(cash > 0, greatest(receipt_net - bases, 0) * amount / cash, 0)
           WHEN bases > 0 AND (receipt_net < bases OR cash = 0)
               THEN base * greatest(receipt_net, 0) / bases
           ELSE base
       END) AS allocated_sales,
       receipt_net
FROM based
GROUP BY ALL
