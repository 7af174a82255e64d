-- uses: supplier_order_packs, purchasing_config_load
WITH packs AS (
    SELECT DISTINCT week_start, pack_name FROM supplier_order_packs
), expected AS (
    SELECT unnest((SELECT list(DISTINCT week_start) FROM packs)) AS week_start, supplier
    FROM (SELECT DISTINCT name AS supplier FROM purchasing_config_load WHERE dimension = 'contact')
), best AS (
    SELECT e.week_start, supplier, first(
        pack_name ORDER BY starts_with(pack_name, supplier) DESC, length(pack_name), pack_name
    ) AS pack_name
    FROM expected e
    LEFT JOIN packs p ON p.week_start = e.week_start AND contains(
        regexp_replace(lower(pack_name), '[ ()._]', '', 'g'),
        nullif(regexp_replace(lower(supplier), '[ ()._]', '', 'g'), '')
    )
    GROUP BY ALL
)
SELECT *, if(pack_name IS NULL, 'no_file', 'matched') AS status FROM best
UNION ALL
SELECT week_start, NULL, pack_name, 'unmatched_file'
FROM packs ANTI JOIN best USING (week_start, pack_name)
