-- uses: receipt_net_sales, payment_cash_residual, item_net_allocation
SELECT source_database, store_name, business_date,
       count(net_sales) AS receipts, sum(net_sales)::DECIMAL(18, 4) AS net_sales,
       count(allocated_amt) AS payment_rows, sum(allocated_amt)::DECIMAL(18, 4) AS allocated_amt,
       count(item_net) AS item_rows, coalesce(sum(item_net), 0) AS item_net
FROM (
    SELECT * FROM receipt_net_sales
    UNION ALL BY NAME SELECT * FROM payment_cash_residual
    UNION ALL BY NAME SELECT * FROM item_net_allocation
)
GROUP BY ALL
