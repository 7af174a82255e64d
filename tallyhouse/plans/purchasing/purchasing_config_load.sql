-- uses: listed_outlets
WITH settings AS (
    SELECT * FROM (
        SELECT row_id, nullif(trim(COLUMNS('sheet_name|col_'), :space), '') FROM supplier_config
    )
    WHERE col_a IS NOT NULL
), requirements AS (
    SELECT * FROM settings
    WHERE sheet_name = 'Supplier Requirements'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY upper(col_a))
), templates AS (
    SELECT * FROM settings
    WHERE sheet_name = 'Email Templates'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY col_a)
)
SELECT 'outlet' AS dimension, row_id, coalesce(nullif(trim(brand, :space), ''), 'Dine-In') AS detail,
       code AS name, coalesce(lower(trim(email, :space)), '') AS setting
FROM listed_outlets
UNION ALL
SELECT 'contact', row_id, coalesce(upper(col_b), 'TO'), col_a, coalesce(lower(col_c), '')
FROM settings WHERE sheet_name = 'Suppliers'
UNION ALL
SELECT 'schedule', row_id, coalesce(upper(col_b), 'ALL'), upper(col_a), coalesce(col_c, '')
FROM settings WHERE sheet_name = 'Delivery Schedule'
UNION ALL
SELECT 'template', row_id, coalesce(col_b, ''), col_a, coalesce(col_c, '') FROM templates
UNION ALL
SELECT DISTINCT 'required', row_id, upper(trim(code, :space)), upper(col_a), ''
FROM (SELECT *, unnest(regexp_split_to_array(col_b, '[,，\n]')) AS code FROM requirements)
WHERE trim(code, :space) <> ''
