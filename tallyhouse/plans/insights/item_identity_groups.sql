-- uses: live_sales_lines
WITH RECURSIVE variants AS (
    SELECT source_database, item_no, upper(item_name) AS item_name,
           sum(coalesce(sub_total, 0))::DECIMAL(18, 4) AS gross_sales
    FROM live_sales_lines
    WHERE item_no <> '' AND item_name <> ''
    GROUP BY ALL
), links AS (
    SELECT DISTINCT source_database, a.item_no AS reached, b.item_no AS next_no
    FROM variants a JOIN variants b USING (source_database, item_name)
), reach AS (
    SELECT source_database, item_no, item_no AS reached FROM variants
    UNION
    SELECT source_database, item_no, next_no FROM reach JOIN links USING (source_database, reached)
), roots AS (
    SELECT source_database, item_no, min(reached) AS group_item_no FROM reach GROUP BY ALL
)
SELECT source_database, item_no, item_name, group_item_no, count(*) OVER w AS group_size,
       gross_sales, (sum(gross_sales) OVER w)::DECIMAL(18, 4) AS group_sales
FROM variants JOIN roots USING (source_database, item_no)
WINDOW w AS (PARTITION BY source_database, group_item_no)
