-- uses: product_report, average_divisors
SELECT source_database, row_level, outlet, item_name, category_code,
       round_even((
           round_even((
               COLUMNS(['gross_sales', 'transactions', 'quantity', 'wastage', 'bill_sales']) / day_count
           )::DECIMAL(38, 6), 1) / if(row_level = 'brand', store_count, 1)
       )::DECIMAL(38, 6), 1)::DOUBLE
FROM product_report JOIN average_divisors USING (source_database)
WHERE period_mode = 'Period'
