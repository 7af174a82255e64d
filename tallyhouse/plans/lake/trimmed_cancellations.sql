-- Cancellations with trimmed text, repeats included.
SELECT * REPLACE (
    trim(source_database, :space) AS source_database,
    trim(store_name, :space) AS store_name,
    trim(sales_no, :space) AS sales_no,
    trim(item_name, :space) AS item_name
)
FROM pos_cancellations
