-- Each receipt's net sales and tax by the report rule.
-- uses: sales_detail
SELECT source_database, store_name, sales_no, business_date,
       sum(net_sales)::DECIMAL(18, 4) AS receipt_net, sum(tax_amt) AS receipt_tax
FROM sales_detail
GROUP BY ALL
