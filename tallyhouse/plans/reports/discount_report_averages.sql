-- uses: discount_report, average_divisors
SELECT period_mode, period, source_database, disc_name,
       round_even((
           round_even((
               COLUMNS(['discount_amt', 'quantity', 'transactions'])
               / if(period_mode = 'Daily', 1, day_count)
           )::DECIMAL(38, 6), 1) / store_count
       )::DECIMAL(38, 6), 1)::DOUBLE,
       bill_sales
FROM discount_report JOIN average_divisors USING (source_database)
WHERE row_level = 'brand'
