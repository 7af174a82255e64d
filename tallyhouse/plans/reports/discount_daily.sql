-- uses: sales_detail, report_receipts
WITH uses AS (
    SELECT source_database, store_name, sales_no, business_date, disc_name, receipt_net,
           sum(disc_amt) AS amount, sum(if(source_database = 'beta', 1, qty)) AS qty
    FROM sales_detail
    JOIN report_receipts USING (source_database, store_name, sales_no, business_date)
    WHERE disc_amt > 0
    GROUP BY ALL
), levels AS (
    SELECT source_database, row_level,
           if(row_level = 'store', store_name, source_database || ' All') AS outlet,
           business_date, disc_name,
           sum(amount)::DECIMAL(18, 4) AS discount_amt, sum(qty)::DECIMAL(18, 4) AS quantity,
           count(*) AS transactions, sum(receipt_net)::DECIMAL(18, 4) AS bill_sales
    FROM (SELECT *, unnest(['store', 'brand']) AS row_level FROM uses)
    GROUP BY ALL
)
SELECT *,
       100 * discount_amt::DOUBLE / sum(discount_amt) OVER w AS discount_ratio,
       100 * transactions / sum(transactions) OVER w AS transaction_ratio,
       if(sum(quantity) OVER w > 0, 100 * quantity::DOUBLE / sum(quantity) OVER w, 0) AS quantity_ratio
FROM levels
WINDOW w AS (PARTITION BY source_database, row_level, outlet, business_date)
