-- One row per distinct trimmed row of the four till tables, with its number of copies.
-- uses: trimmed_lines, trimmed_tenders, trimmed_cancellations, trimmed_items
SELECT table_name, source_database, coalesce(c_date, m_date) AS dated, uploaded_at, sub_total, copies
FROM (
    SELECT 'pos_lines' AS table_name, *, count(*) AS copies FROM trimmed_lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'pos_tenders' AS table_name, *, count(*) AS copies FROM trimmed_tenders GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'pos_cancellations' AS table_name, *, count(*) AS copies
    FROM trimmed_cancellations GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'item_master' AS table_name, *, count(*) AS copies FROM trimmed_items GROUP BY ALL
)
