-- uses: order_checklist, purchasing_config_load
WITH found AS (
    SELECT week_start, supplier,
           coalesce(list(DISTINCT outlet) FILTER (status = 'covered'), []) AS found_codes
    FROM order_checklist
    GROUP BY ALL
), required AS (
    SELECT name, list(detail ORDER BY detail) AS codes
    FROM purchasing_config_load
    WHERE dimension = 'required'
    GROUP BY name
), compared AS (
    SELECT *, [code FOR code IN coalesce(codes, []) IF NOT list_contains(found_codes, code)] AS absent
    FROM found LEFT JOIN required ON name = upper(supplier)
)
SELECT week_start, supplier, coalesce(len(codes), 0) AS required_count,
       len(found_codes) AS found_count,
       len(list_intersect(coalesce(codes, []), found_codes)) AS covered_count,
       len(absent) AS missing_count, absent AS missing_outlets
FROM compared
