-- uses: sales_detail, clean_tenders
WITH kept AS (
    SELECT 'festive' AS filter_name, * FROM sales_detail
    WHERE business_date BETWEEN '2024-12-20' AND '2025-01-12' AND isodow(business_date) >= 5
      AND source_database IN ('alpha', 'beta') AND lower(category_code) IN ('drinks', 'bowls')
    UNION ALL
    SELECT 'members', * FROM sales_detail
    WHERE store_name = 'GRAND QUILLON' AND strftime(business_date, '%Y-%m') = '2024-12'
      AND lower(disc_name) IN ('member 10%', 'student 15%')
    UNION ALL
    SELECT 'launch', * FROM sales_detail
    WHERE strftime(business_date, '%G-W%V') IN ('2024-W49', '2025-W01')
      AND lower(item_name) IN ('plum tea', 'ember tofu flat noodles')
), receipts AS (
    SELECT filter_name, source_database, store_name, sales_no, business_date, count(*) AS line_count,
           sum(net_sales)::DECIMAL(18, 4) AS net_total, sum(tax_amt)::DECIMAL(18, 4) AS tax_total
    FROM kept
    GROUP BY ALL
)
SELECT r.*, count(uploaded_at) AS tender_count,
       coalesce(sum(tender_amt), 0)::DECIMAL(18, 4) AS tender_amt
FROM receipts r
LEFT JOIN clean_tenders USING (source_database, store_name, sales_no, business_date)
WHERE filter_name <> 'festive' OR lower(payment_name) IN ('visa', 'cash')
GROUP BY ALL
