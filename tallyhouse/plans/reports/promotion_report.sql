-- uses: sales_detail, period_labels
WITH labelled AS (
    SELECT *, unnest(['item', 'discount']) AS grouped_by, unnest([item_name, disc_name]) AS label
    FROM sales_detail
), stores AS (
    SELECT grouped_by, period_mode, period, source_database, store_name AS outlet, label,
           sum(sub_total) AS gross, count(DISTINCT sales_no) AS transactions, sum(qty) AS sold
    FROM labelled JOIN period_labels USING (business_date)
    WHERE label <> ''
    GROUP BY ALL
), shared AS (
    SELECT *,
           100 * gross / nullif(greatest(sum(gross) OVER w, 0), 0) AS sales_ratio,
           100 * transactions / sum(transactions) OVER w AS transaction_ratio,
           100 * sold / nullif(greatest(sum(sold) OVER w, 0), 0) AS quantity_ratio
    FROM stores
    WINDOW w AS (PARTITION BY grouped_by, period_mode, period, source_database, outlet)
), rounded AS (
    SELECT grouped_by, period_mode, period, source_database, 'store' AS row_level, outlet, label,
           round_even(gross, 1) AS gross_sales, transactions, round_even(sold, 1) AS quantity,
           round_even(coalesce(COLUMNS('_ratio$'), 0)::DECIMAL(38, 6), 2)::DOUBLE
    FROM shared
)
SELECT * REPLACE (
    gross_sales::DOUBLE AS gross_sales, transactions::BIGINT AS transactions,
    quantity::DOUBLE AS quantity
)
FROM (
    SELECT * FROM rounded
    UNION ALL
    SELECT grouped_by, period_mode, period, 'All', 'period', 'All', 'All',
           sum(gross_sales), sum(transactions), sum(quantity), 100, 100, 100
    FROM rounded GROUP BY grouped_by, period_mode, period
    UNION ALL
    SELECT grouped_by, period_mode, 'SUMMARY', 'All', 'summary', 'All', 'Total',
           sum(gross_sales), sum(transactions), sum(quantity), 100, 100, 100
    FROM rounded GROUP BY grouped_by, period_mode
)
