-- uses: payment_store_daily
WITH named AS (
    SELECT source_database, business_date, payment_name, is_total,
           sum(payment_sales) AS payment_sales, sum(receipts)::BIGINT AS receipts,
           sum(bill_sales)::DECIMAL(18, 4) AS bill_sales
    FROM payment_store_daily
    WHERE NOT is_total
    GROUP BY ALL
), days AS (
    SELECT source_database, business_date,
           sum(payment_sales) FILTER (NOT is_total) AS day_sales,
           (sum(receipts) FILTER (is_total))::BIGINT AS day_receipts,
           (sum(bill_sales) FILTER (NOT is_total))::DECIMAL(18, 4) AS day_bills
    FROM payment_store_daily
    GROUP BY ALL
    HAVING NOT bool_and(is_total)
)
SELECT named.*, if(day_sales > 0, 100 * payment_sales / day_sales, 0) AS sales_ratio,
       100 * receipts / day_receipts AS receipt_ratio
FROM named JOIN days USING (source_database, business_date)
UNION ALL
SELECT source_database, business_date, 'TOTAL', true, day_sales, day_receipts, day_bills, 100, 100
FROM days
