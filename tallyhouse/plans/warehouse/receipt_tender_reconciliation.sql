-- uses: report_receipts, receipt_net_sales, clean_tenders, clean_cancellations
WITH paid AS (
    SELECT source_database, store_name, sales_no, business_date,
           sum(coalesce(tender_amt, 0)) AS amount
    FROM clean_tenders
    WHERE store_name IS NOT NULL AND sales_no IS NOT NULL AND business_date IS NOT NULL
    GROUP BY ALL
), cancelled AS (
    SELECT DISTINCT source_database, store_name, sales_no, business_date, true AS is_cancelled
    FROM clean_cancellations
)
SELECT source_database, store_name, business_date,
       count(receipt_net) AS receipts,
       count(receipt_net) FILTER (amount IS NULL) AS unpaid_receipts,
       coalesce(sum(net_sales), 0)::DECIMAL(18, 4) AS warehouse_net,
       coalesce(sum(receipt_net), 0)::DECIMAL(18, 4) AS report_net,
       coalesce(sum(net_sales) - sum(receipt_net), 0)::DECIMAL(18, 4) AS net_gap,
       coalesce(sum(amount) FILTER (receipt_net IS NOT NULL), 0)::DECIMAL(18, 4) AS live_tender_amt,
       coalesce(sum(amount) FILTER (receipt_net IS NULL AND is_cancelled), 0)::DECIMAL(18, 4)
           AS cancelled_tender_amt,
       coalesce(sum(amount) FILTER (receipt_net IS NULL AND is_cancelled IS NULL), 0)::DECIMAL(18, 4)
           AS orphan_tender_amt
FROM report_receipts
JOIN receipt_net_sales USING (source_database, store_name, sales_no, business_date)
FULL JOIN paid USING (source_database, store_name, sales_no, business_date)
LEFT JOIN cancelled USING (source_database, store_name, sales_no, business_date)
GROUP BY ALL
