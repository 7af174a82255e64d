-- uses: clean_lines, clean_cancellations
WITH judged AS (
    SELECT *,
           NOT EXISTS (
               FROM clean_cancellations c
               WHERE c.source_database = l.source_database AND c.store_name = l.store_name
                 AND c.sales_no = l.sales_no AND c.business_date = l.business_date
                 AND c.item_name = l.item_name
           ) AS item_kept,
           NOT EXISTS (
               FROM clean_cancellations c
               WHERE c.source_database = l.source_database AND c.store_name = l.store_name
                 AND c.sales_no = l.sales_no AND c.business_date = l.business_date
           ) AS receipt_kept
    FROM clean_lines l
)
SELECT source_database, store_name, business_date,
       count(*) AS all_lines,
       count(*) FILTER (item_kept) AS item_policy_lines,
       count(*) FILTER (receipt_kept) AS receipt_policy_lines,
       coalesce(sum(sub_total), 0)::DECIMAL(18, 4) AS all_sales,
       coalesce(sum(sub_total) FILTER (item_kept), 0)::DECIMAL(18, 4) AS item_policy_sales,
       coalesce(sum(sub_total) FILTER (receipt_kept), 0)::DECIMAL(18, 4) AS receipt_policy_sales
FROM judged
GROUP BY ALL
