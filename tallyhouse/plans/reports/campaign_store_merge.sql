WITH saves AS (
    SELECT *, try_cast(payload AS JSON) AS j FROM campaign_log WHERE change_kind = 'save'
), read AS (
    SELECT campaign_id, change_id, changed_at, j, trim(j ->> 'name', :space) AS name,
           try_cast(j ->> 'date_from' AS DATE) AS date_from,
           try_cast(j ->> 'date_to' AS DATE) AS date_to,
           coalesce(try_cast(j -> 'weekdays' AS INT[]), []) AS weekdays,
           j ->> '$.outlets[*]' AS outlets, j ->> '$.brands[*]' AS brands,
           j ->> '$.categories[*]' AS categories, j ->> '$.products[*]' AS products,
           j ->> '$.discounts[*]' AS discounts, j ->> '$.promotion_types[*]' AS promotion_types
    FROM saves
    WHERE json_type(j) = 'OBJECT'
), valid AS (
    SELECT * FROM read
    WHERE name <> '' AND len(brands) > 0 AND coalesce(date_from <= date_to, true)
      AND (j ->> 'date_from') IS NOT DISTINCT FROM date_from::VARCHAR
      AND (j ->> 'date_to') IS NOT DISTINCT FROM date_to::VARCHAR
      AND json_type(j, ['name', 'details']) <@ ['VARCHAR', 'NULL']
      AND json_type(j, [
          'weekdays', 'outlets', 'brands', 'categories', 'products', 'discounts', 'promotion_types'
      ]) <@ ['ARRAY', 'NULL']
      AND json_type(j, '$.weekdays[*]') <@ ['BIGINT', 'UBIGINT', 'NULL']
      AND list_concat(
          json_type(j, '$.outlets[*]'), json_type(j, '$.brands[*]'),
          json_type(j, '$.categories[*]'), json_type(j, '$.products[*]'),
          json_type(j, '$.discounts[*]'), json_type(j, '$.promotion_types[*]')
      ) <@ ['VARCHAR', 'NULL']
)
SELECT * EXCLUDE (change_id, changed_at, j),
       arg_min(changed_at, change_id) OVER (PARTITION BY campaign_id) AS created_at,
       change_id AS last_change_id
FROM valid v
WHERE NOT EXISTS (
    FROM campaign_log d
    WHERE d.change_kind = 'delete' AND d.campaign_id = v.campaign_id AND d.change_id > v.change_id
)
QUALIFY change_id = max(change_id) OVER (PARTITION BY campaign_id)
