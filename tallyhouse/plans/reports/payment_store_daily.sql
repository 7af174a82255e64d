-- uses: tender_net_allocation, report_receipts
WITH named AS (
    SELECT source_database, store_name, business_date, payment_name, false AS is_total,
           sum(allocated_sales) AS payment_sales, count(*) AS receipts,
           sum(receipt_net)::DECIMAL(18, 4) AS bill_sales
    FROM tender_net_allocation
    GROUP BY ALL
), days AS (
    SELECT *
    FROM (
        SELECT source_database, store_name, business_date, count(*) AS day_receipts,
               sum(receipt_net)::DECIMAL(18, 4) AS day_bills
        FROM report_receipts GROUP BY ALL
    ) LEFT JOIN (
        SELECT source_database, store_name, business_date, sum(payment_sales) AS day_sales
        FROM named GROUP BY ALL
    ) USING (source_database, store_name, business_date)
)
SELECT named.*, if(day_sales > 0, 100 * payment_sales / day_sales, 0) AS sales_ratio,
       100 * receipts / day_receipts AS receipt_ratio
FROM named JOIN days USING (source_database, store_name, business_date)
UNION ALL
SELECT source_database, store_name, business_date, 'TOTAL', true,
       coalesce(day_sales, 0), day_receipts, day_bills, 100, 100
FROM days
