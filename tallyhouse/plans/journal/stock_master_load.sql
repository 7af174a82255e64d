WITH captions AS (
    SELECT unnest(cells) AS caption, generate_subscripts(cells, 1) AS place
    FROM stock_sheet
    WHERE row_no = (SELECT min(row_no) FROM stock_sheet)
), aliases(field, preference, alias) AS (
    VALUES ('code', 1, 'STOCK'),
           ('category', 1, 'DEPT'), ('category', 2, 'Category'),
           ('group', 1, 'AC_GROUP'), ('group', 2, 'Sales Category'), ('group', 3, '業績計算分類'),
           ('description', 1, 'DESCRIP1'), ('description', 2, 'Description')
), places AS (
    SELECT field, first(place ORDER BY preference, place) AS place
    FROM aliases JOIN captions ON contains(lower(caption), lower(alias))
    GROUP BY field
), listed AS (
    SELECT row_no, [trim(cell, :space) FOR cell IN cells] AS texts,
           (SELECT map(list(field), list(place)) FROM places) AS place_of
    FROM stock_sheet
    WHERE row_no > (SELECT min(row_no) FROM stock_sheet)
      AND (SELECT count(*) FROM places WHERE field <> 'description') = 3
)
SELECT texts[place_of['code']] AS stock_code,
       coalesce(texts[place_of['category']], '') AS category,
       coalesce(texts[place_of['group']], '') AS sales_category,
       coalesce(texts[place_of['description']], '') AS description,
       if(upper(sales_category) IN ('DINE-IN', 'TAKEAWAY', 'DELIVERY'), upper(sales_category), NULL)
           AS order_type
FROM listed
WHERE stock_code <> ''
QUALIFY row_no = min(row_no) OVER (PARTITION BY stock_code)
