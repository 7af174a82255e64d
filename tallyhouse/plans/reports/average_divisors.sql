-- Per source, the trading days of the whole chain and the source's own stores.
-- uses: sales_detail
SELECT source_database, (SELECT count(DISTINCT business_date) FROM sales_detail) AS day_count,
       count(DISTINCT store_name) AS store_count
FROM sales_detail
GROUP BY source_database
