-- uses: payment_report, average_divisors
WITH per_day AS (
    SELECT * REPLACE (
        round_even((payment_sales / day_count)::DECIMAL(38, 6), 1) AS payment_sales,
        round_even((receipts / day_count)::DECIMAL(38, 6), 2) AS receipts,
        round_even((bill_sales / day_count)::DECIMAL(38, 6), 1) AS bill_sales,
        if(row_level = 'brand', store_count, 1) AS store_count
    )
    FROM payment_report JOIN average_divisors USING (source_database)
    WHERE row_level = 'brand' OR is_total
)
SELECT * EXCLUDE (day_count, store_count) REPLACE (
    round_even((payment_sales / store_count)::DECIMAL(38, 6), 1)::DOUBLE AS payment_sales,
    round_even((receipts / store_count)::DECIMAL(38, 6), 2)::DOUBLE AS receipts,
    round_even((bill_sales / store_count)::DECIMAL(38, 6), 1)::DOUBLE AS bill_sales
)
FROM per_day
