-- uses: sales_detail
WITH shown AS (
    SELECT source_database, store_name, sales_no, business_date, payment_methods, item_name,
           category_code, qty, round_even(sub_total, 1)::DECIMAL(18, 4) AS sub_total, disc_name,
           round_even(discount, 1)::DECIMAL(18, 4) AS discount,
           round_even(net_sales, 1)::DECIMAL(18, 4) AS net_sales
    FROM sales_detail
)
SELECT (row_number() OVER (
           ORDER BY net_sales DESC, business_date, store_name, sales_no, item_name, source_database,
                    qty, sub_total, disc_name, discount
       ))::INT AS row_pos, *
FROM shown
QUALIFY row_pos <= 1000
