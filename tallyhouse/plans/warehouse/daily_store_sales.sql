-- uses: receipt_net_sales
SELECT source_database, store_name, business_date,
       count(*) AS receipts, sum(net_sales)::DECIMAL(18, 4) AS net_sales
FROM receipt_net_sales
GROUP BY ALL
