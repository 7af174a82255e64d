-- uses: product_report
SELECT period_mode, row_level, count(*) AS row_count,
       sum(gross_sales::DECIMAL(18, 2))::DOUBLE AS gross_sales,
       sum(transactions)::BIGINT AS transactions,
       sum(COLUMNS('^(quantity|wastage|bill_sales)$|_ratio$')::DECIMAL(18, 2))::DOUBLE
FROM (
    SELECT *, lower(concat_ws(' ', period, outlet, item_name, category_code)) AS text
    FROM product_report
)
WHERE contains(text, 'ginger') AND contains(text, 'prawn')
GROUP BY ALL
