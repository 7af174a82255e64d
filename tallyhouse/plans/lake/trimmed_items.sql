-- Item versions with trimmed text, repeats included.
SELECT * REPLACE (
    trim(source_database, :space) AS source_database,
    trim(item_name, :space) AS item_name,
    trim(category_code, :space) AS category_code
)
FROM item_master
