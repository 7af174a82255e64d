-- uses: sales_detail
WITH searches AS (
    SELECT unnest(['', 'ginger VISA', 'quillon 2025-01 tea', '10%', 'no.2', 'AÇAÍ']) AS search_text
), searched AS (
    SELECT *, lower(concat_ws(
        ' ', business_date, store_name, sales_no, payment_methods, item_name, category_code, disc_name
    )) AS text
    FROM sales_detail
)
SELECT search_text, count(text) AS row_count,
       count(DISTINCT (source_database, store_name, sales_no, business_date)) FILTER (
           NOT regexp_matches(payment_methods, '(?i)(^|[^\pL\pN_])(WASTAGE|STAFF MEAL)([^\pL\pN_]|$)')
       ) AS receipts,
       coalesce(sum(round_even(net_sales, 1)), 0)::DECIMAL(18, 4) AS net_sales
FROM searches
LEFT JOIN searched
    ON list_bool_and([contains(text, token) FOR token IN string_split(lower(search_text), ' ')])
GROUP BY ALL
