-- Sales lines with trimmed text, repeats included.
SELECT * REPLACE (
    trim(source_database, :space) AS source_database,
    trim(store_name, :space) AS store_name,
    trim(sales_no, :space) AS sales_no,
    trim(item_no, :space) AS item_no,
    trim(item_name, :space) AS item_name,
    trim(disc_name, :space) AS disc_name,
    trim(take_away_item, :space) AS take_away_item
)
FROM pos_lines
