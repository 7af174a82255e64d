-- uses: report_receipts, period_labels
WITH stores AS (
    SELECT period_mode, period, source_database, store_name,
           count(*) AS receipts, sum(receipt_net)::DECIMAL(18, 4) AS net_sales
    FROM report_receipts JOIN period_labels USING (business_date)
    GROUP BY ALL
)
SELECT *, if(sum(net_sales) OVER brand > 0, 100 * net_sales::DOUBLE / sum(net_sales) OVER brand, 0)
    AS sales_ratio
FROM stores
WINDOW brand AS (PARTITION BY period_mode, period, source_database)
