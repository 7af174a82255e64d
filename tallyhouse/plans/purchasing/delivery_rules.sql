-- The delivery schedule with its day names as sorted weekday numbers.
WITH names AS (
    SELECT *, [lower(trim(name, :space)) FOR name IN string_split(coalesce(col_c, ''), ',')] AS names
    FROM supplier_config
    WHERE sheet_name = 'Delivery Schedule'
)
SELECT row_id, upper(trim(col_a, :space)) AS rule_supplier,
       coalesce(nullif(upper(trim(col_b, :space)), ''), 'ALL') AS rule_outlet,
       [
           n::INT FOR n IN range(7) IF list_has_any(names, [
               lower(strftime(DATE '2024-01-01' + n::INT, '%A')),
               lower(strftime(DATE '2024-01-01' + n::INT, '%a')),
               '星期' || '一二三四五六日'[n + 1]
           ])
       ] AS days
FROM names
