-- uses: journal_order_type_lines
WITH totals AS (
    SELECT store_code,
           count(DISTINCT receipt) AS total_receipts,
           count(DISTINCT receipt) FILTER (order_type = 'DINE-IN') AS dine_in_receipts,
           sum(if(order_type = 'DINE-IN', sub_total, 0)) AS dine_in_sales,
           sum(if(order_type = 'DINE-IN', svc_amt, 0)) AS dine_in_service,
           count(DISTINCT receipt) FILTER (order_type = 'TAKEAWAY') AS takeaway_receipts,
           sum(if(order_type = 'TAKEAWAY', sub_total, 0)) AS takeaway_sales,
           sum(if(order_type = 'TAKEAWAY', net_amount, 0)) AS takeaway_net,
           count(DISTINCT receipt) FILTER (order_type = 'DELIVERY') AS delivery_receipts,
           sum(if(order_type = 'DELIVERY', sub_total, 0)) AS delivery_sales,
           sum(if(order_type = 'DELIVERY', net_amount, 0)) AS delivery_net,
           count(DISTINCT receipt) FILTER (order_type = 'UNKNOWN') AS unknown_receipts,
           sum(if(order_type = 'UNKNOWN', sub_total, 0)) AS unknown_sales,
           sum(sub_total) AS total_sales, sum(net_amount) AS total_net, sum(tax_amt) AS total_tax,
           min(receipt_date) AS first_date, max(receipt_date) AS last_date,
           string_agg(DISTINCT order_type, ', ' ORDER BY order_type) AS order_types
    FROM (SELECT *, (file_path, header_row) AS receipt FROM journal_order_type_lines)
    WHERE sub_total > 0 AND item_name <> 'Stock'
    GROUP BY ALL
)
SELECT store_code, total_receipts,
       dine_in_receipts, round(COLUMNS('dine_in_(sales|service)')::DECIMAL(38, 6), 2)::DOUBLE,
       takeaway_receipts, round(COLUMNS('takeaway_(sales|net)')::DECIMAL(38, 6), 2)::DOUBLE,
       delivery_receipts, round(COLUMNS('delivery_(sales|net)')::DECIMAL(38, 6), 2)::DOUBLE,
       unknown_receipts,
       round(COLUMNS('unknown_sales|total_(sales|net|tax)')::DECIMAL(38, 6), 2)::DOUBLE,
       first_date, last_date, order_types
FROM totals
