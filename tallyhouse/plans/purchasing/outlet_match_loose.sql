-- uses: typed_outlet_names, listed_outlets
WITH names AS (
    SELECT row_id, code, nullif(lower(trim(unnest([outlet_code, full_name]), :space)), '') AS name
    FROM listed_outlets
), tried AS (
    SELECT file_path, sheet_name, typed_name, text,
           arg_max(code, row_id) FILTER (name = text) AS equal, arg_min(code, row_id) AS loose
    FROM (
        SELECT *, unnest(coalesce(regexp_split_to_array(text, '[' || :space || ']+'), [NULL])) AS word
        FROM typed_outlet_names
    )
    LEFT JOIN names ON contains(text, name) OR contains(name, word)
    GROUP BY ALL
)
SELECT file_path, sheet_name, typed_name,
       if(text IS NULL, 'EMPTY', coalesce(equal, loose, 'UNKNOWN')) AS outlet_code,
       CASE WHEN text IS NULL THEN 'empty'
            WHEN equal IS NOT NULL THEN 'exact'
            WHEN loose IS NOT NULL THEN 'loose'
            ELSE 'unknown'
       END AS match_kind
FROM tried
