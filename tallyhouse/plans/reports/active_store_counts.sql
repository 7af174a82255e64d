-- uses: sales_detail
WITH selected AS (
    SELECT unnest([strftime(business_date, '%Y-%m'), 'all']) AS selection, * FROM sales_detail
)
SELECT selection, source_database, false AS is_overall, count(DISTINCT store_name) AS active_stores
FROM selected GROUP BY selection, source_database
UNION ALL
SELECT selection, NULL, true, count(DISTINCT store_name) FROM selected GROUP BY selection
