-- uses: campaign_store_merge, sales_detail
WITH labels AS (
    SELECT campaign_id, source_database, store_name,
           if(discounts <> [] AND products = [], disc_name, item_name) AS label,
           sum(sub_total)::DECIMAL(18, 4) AS gross_sales, count(DISTINCT sales_no) AS transactions,
           sum(qty)::DECIMAL(18, 4) AS quantity
    FROM campaign_store_merge JOIN sales_detail
        ON business_date BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')
    WHERE list_contains(brands, source_database)
      AND (outlets = [] OR list_contains(outlets, store_name))
      AND (weekdays = [] OR list_contains(weekdays, isodow(business_date) - 1))
      AND (categories = [] OR list_contains([lower(x) FOR x IN categories], lower(category_code)))
      AND (products = [] OR list_contains([lower(x) FOR x IN products], lower(item_name)))
      AND (discounts = [] OR list_contains([lower(x) FOR x IN discounts], lower(disc_name)))
      AND label <> ''
    GROUP BY ALL
)
SELECT *,
       if(sum(gross_sales) OVER w > 0, 100 * gross_sales::DOUBLE / sum(gross_sales) OVER w, 0)
           AS sales_ratio,
       100 * transactions / sum(transactions) OVER w AS transaction_ratio,
       if(sum(quantity) OVER w > 0, 100 * quantity::DOUBLE / sum(quantity) OVER w, 0) AS quantity_ratio
FROM labels
WINDOW w AS (PARTITION BY campaign_id, source_database, store_name)
