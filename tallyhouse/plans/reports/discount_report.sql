-- uses: discount_daily, period_labels
SELECT period_mode, period, source_database, row_level, outlet, disc_name,
       round_even(sum(discount_amt), 1)::DOUBLE AS discount_amt,
       round_even(sum(quantity), 1)::DOUBLE AS quantity,
       sum(transactions)::BIGINT AS transactions,
       round_even(sum(bill_sales), 1)::DOUBLE AS bill_sales,
       round_even(avg(COLUMNS('_ratio$'))::DECIMAL(38, 6), 2)::DOUBLE
FROM discount_daily JOIN period_labels USING (business_date)
GROUP BY ALL
