-- uses: sales_detail, journal_order_type_lines, journal_stores
SELECT 'pos' AS feed, source_database AS brand, store_name AS store_key, business_date, store_name,
       count(DISTINCT sales_no) AS receipts,
       sum(sub_total)::DOUBLE AS gross_sales, sum(net_sales)::DOUBLE AS net_sales
FROM sales_detail
GROUP BY ALL
UNION ALL
SELECT 'journal', brand, store_code, receipt_date, store_name,
       count(DISTINCT receipt_no), sum(sub_total), sum(net_amount)
FROM journal_order_type_lines JOIN journal_stores USING (store_code)
WHERE receipt_date IS NOT NULL
GROUP BY ALL
