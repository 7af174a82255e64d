-- uses: receipt_net_sales, clean_tenders
WITH non_cash AS (
    SELECT source_database, store_name, sales_no, business_date,
           coalesce(nullif(upper(payment_name), ''), 'UNKNOWN') AS payment_name,
           sum(coalesce(tender_amt, 0))::DECIMAL(18, 4) AS allocated_amt,
           net_sales AS receipt_net
    FROM receipt_net_sales
    JOIN clean_tenders USING (source_database, store_name, sales_no, business_date)
    WHERE upper(payment_name) IS DISTINCT FROM 'CASH'
    GROUP BY ALL
)
SELECT * FROM non_cash
UNION ALL
SELECT source_database, store_name, sales_no, business_date, 'CASH',
       greatest(net_sales - coalesce(sum(allocated_amt), 0), 0)::DECIMAL(18, 4), net_sales
FROM receipt_net_sales
LEFT JOIN non_cash USING (source_database, store_name, sales_no, business_date)
GROUP BY source_database, store_name, sales_no, business_date, net_sales
