-- uses: typed_outlet_names, listed_outlets
WITH rules AS (
    SELECT row_id, code, unnest(string_split(trim(name_pattern, :space), '|')) AS alternative
    FROM listed_outlets
)
SELECT file_path, sheet_name, typed_name,
       coalesce(arg_min(code, row_id), if(text IS NULL, 'EMPTY', 'UNKNOWN')) AS outlet_code,
       min(row_id) AS rule_id
FROM typed_outlet_names
LEFT JOIN rules ON alternative <> ''
    AND text LIKE '%' || replace(regexp_replace(alternative, '[%_!]', '!\0', 'g'), '.*', '%') || '%'
        ESCAPE '!'
GROUP BY file_path, sheet_name, typed_name, text
