-- uses: payment_store_daily, payment_brand_daily, period_labels
WITH daily AS (
    SELECT source_database, row_level, outlet, business_date, payment_name, is_total, receipts,
           round_even(COLUMNS('_sales$')::DECIMAL(38, 6), 1),
           round_even(COLUMNS('_ratio$')::DECIMAL(38, 6), 2)
    FROM (
        SELECT *, 'store' AS row_level, store_name AS outlet FROM payment_store_daily
        UNION ALL BY NAME
        SELECT *, 'brand' AS row_level, source_database || ' All' AS outlet FROM payment_brand_daily
    )
)
SELECT period_mode, period, source_database, row_level, outlet, payment_name, is_total,
       sum(payment_sales)::DOUBLE AS payment_sales, sum(receipts)::BIGINT AS receipts,
       sum(bill_sales)::DOUBLE AS bill_sales,
       round_even(avg(COLUMNS('_ratio$'))::DECIMAL(38, 6), 2)::DOUBLE
FROM daily JOIN period_labels USING (business_date)
GROUP BY ALL
