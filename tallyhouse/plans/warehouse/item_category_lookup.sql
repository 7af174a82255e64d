-- uses: trimmed_items
SELECT source_database, item_name, count(*) AS versions,
       first(category_code ORDER BY m_date DESC NULLS LAST, category_code DESC)
           FILTER (category_code IS NOT NULL) AS latest_category,
       coalesce(max(category_code), '') AS report_category
FROM (SELECT DISTINCT * FROM trimmed_items)
WHERE item_name IS NOT NULL
GROUP BY ALL
