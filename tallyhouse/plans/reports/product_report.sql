-- uses: sales_detail, report_receipts, clean_tenders, period_labels
WITH wasted AS (
    SELECT DISTINCT source_database, store_name, sales_no, business_date, true AS is_wasted
    FROM clean_tenders
    WHERE upper(payment_name) = 'WASTAGE'
), stores AS (
    SELECT period_mode, period, source_database, store_name, item_name, category_code,
           sum(sub_total) AS gross, count(DISTINCT sales_no) AS numbers, sum(qty) AS sold,
           sum(if(is_wasted, qty, 0)) AS waste, sum(receipt_net) AS bills
    FROM sales_detail
    JOIN report_receipts USING (source_database, store_name, sales_no, business_date)
    LEFT JOIN wasted USING (source_database, store_name, sales_no, business_date)
    JOIN period_labels USING (business_date)
    GROUP BY ALL
), levels AS (
    SELECT period_mode, period, source_database, row_level,
           if(row_level = 'store', store_name, source_database || ' All') AS outlet,
           item_name, category_code, sum(gross) AS gross_sales, sum(numbers)::BIGINT AS transactions,
           sum(sold) AS quantity, sum(waste) AS wastage, sum(bills) AS bill_sales
    FROM (SELECT *, unnest(['store', 'brand']) AS row_level FROM stores)
    GROUP BY ALL
), shared AS (
    SELECT *,
           100 * gross_sales / nullif(greatest(sum(gross_sales) OVER w, 0), 0) AS sales_ratio,
           100 * quantity / nullif(greatest(sum(quantity) OVER w, 0), 0) AS quantity_ratio,
           100 * wastage / nullif(greatest(sum(quantity + wastage) OVER w, 0), 0) AS wastage_ratio,
           100 * bill_sales / nullif(greatest(sum(bill_sales) OVER w, 0), 0) AS bill_ratio
    FROM levels
    WINDOW w AS (PARTITION BY period_mode, period, source_database, row_level, outlet)
)
SELECT period_mode, period, source_database, row_level, outlet, item_name, category_code,
       round_even(gross_sales, 1)::DOUBLE AS gross_sales, transactions,
       round_even(COLUMNS(['quantity', 'wastage', 'bill_sales']), 1)::DOUBLE,
       round_even(coalesce(COLUMNS('_ratio$'), 0)::DECIMAL(38, 6), 2)::DOUBLE
FROM shared
