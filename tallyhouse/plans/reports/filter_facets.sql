-- uses: live_sales_lines, clean_tenders, trimmed_items
WITH combinations AS (
    SELECT store_name AS outlet, strftime(business_date, '%Y-%m') AS month,
           strftime(business_date, '%G-W%V') AS week, item_name AS product, disc_name AS discount,
           category_code AS category, payment_name AS payment
    FROM live_sales_lines
    LEFT JOIN trimmed_items USING (source_database, item_name)
    LEFT JOIN clean_tenders USING (source_database, store_name, sales_no, business_date)
    WHERE business_date BETWEEN '2024-12-08' AND '2025-01-24'
), offers AS (
    SELECT *,
           unnest(['outlet', 'month', 'week', 'product', 'discount', 'category', 'payment']) AS facet,
           unnest([outlet, month, week, product, discount, category, payment]) AS facet_value
    FROM combinations
)
SELECT DISTINCT facet, facet_value
FROM offers
WHERE facet_value <> ''
  AND (facet = 'outlet' OR outlet = 'GRAND QUILLON')
  AND (facet = 'month' OR month = '2024-12')
  AND (facet = 'category' OR category IN ('DRINKS', 'NOODLES'))
  AND (facet = 'discount' OR discount IN ('MEMBER 10%', 'STUDENT 15%'))
  AND (facet = 'payment' OR payment IN ('VISA', 'CASH'))
