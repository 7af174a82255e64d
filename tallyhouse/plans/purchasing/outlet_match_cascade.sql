-- uses: typed_outlet_names, listed_outlets
WITH names AS (
    SELECT row_id, code, nullif(lower(trim(full_name, :space)), '') AS name,
           lower(trim(outlet_code, :space)) AS short_name,
           [w FOR w IN regexp_split_to_array(name, '[' || :space || ']+') IF length(w) > 1] AS words,
           [nullif(lower(trim(a, :space)), '') FOR a IN aliases] AS others
    FROM listed_outlets
), tiers AS (
    SELECT text, row_id, code, CASE
        WHEN text = name THEN 1
        WHEN contains(text, name) THEN 2
        WHEN contains(text, words[-1]) AND contains(text, coalesce(words[-2], '')) THEN 3
        WHEN contains(text, short_name) THEN 4
        WHEN list_bool_or([contains(text, other) FOR other IN others]) THEN 5
    END AS tier
    FROM (SELECT DISTINCT text FROM typed_outlet_names) JOIN names ON text IS NOT NULL
), best AS (
    SELECT text, min(tier) AS tier, first(code ORDER BY tier, row_id) AS code
    FROM tiers
    WHERE tier IS NOT NULL
    GROUP BY text
)
SELECT file_path, sheet_name, typed_name,
       if(text IS NULL, 'EMPTY', coalesce(
           code, nullif(upper(regexp_replace(text, '[^\pL\pN]', '', 'g')[:4]), ''), 'UNKNOWN'
       )) AS outlet_code,
       if(text IS NULL, 0, coalesce(tier, 6)) AS tier
FROM typed_outlet_names LEFT JOIN best USING (text)
