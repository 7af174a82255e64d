-- uses: live_sales_lines, clean_tenders, trimmed_items
WITH categories AS (
    SELECT source_database, item_name, max(category_code) AS category_code
    FROM trimmed_items
    GROUP BY ALL
), methods AS (
    SELECT source_database, store_name, sales_no, business_date,
           string_agg(DISTINCT payment_name, ', ' ORDER BY payment_name) AS payment_methods
    FROM clean_tenders
    GROUP BY ALL
)
SELECT source_database, store_name, sales_no, business_date,
       coalesce(item_name, '') AS item_name,
       coalesce(category_code, '') AS category_code,
       coalesce(payment_methods, '') AS payment_methods,
       coalesce(qty, 0) AS qty,
       coalesce(sub_total, 0) AS sub_total,
       coalesce(disc_name, '') AS disc_name,
       coalesce(disc_amt, 0) AS disc_amt,
       (coalesce(disc_amt, 0) + coalesce(pro_disc_amt, 0))::DECIMAL(18, 4) AS discount,
       coalesce(tax_amt, 0) AS tax_amt,
       (
           coalesce(sub_total, 0) - discount + coalesce(svc_amt, 0) - if(
               source_database = 'beta' AND upper(take_away_item) IS DISTINCT FROM 'Y',
               0, coalesce(tax_amt, 0)
           )
       )::DECIMAL(18, 4) AS net_sales
FROM live_sales_lines
LEFT JOIN categories USING (source_database, item_name)
LEFT JOIN methods USING (source_database, store_name, sales_no, business_date)
WHERE store_name IS NOT NULL AND sales_no IS NOT NULL AND business_date IS NOT NULL
