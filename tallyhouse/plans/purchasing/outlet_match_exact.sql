-- uses: typed_outlet_names, listed_outlets
WITH names AS (
    SELECT row_id, code,
           nullif(translate(lower(unnest([outlet_code, full_name, name_in_email])), :space, ''), '') AS name
    FROM listed_outlets
), tried AS (
    SELECT *,
           (SELECT arg_max(code, row_id) FROM names WHERE name = translate(text, :space, '')) AS direct,
           (
               SELECT arg_max(code, row_id) FROM names
               WHERE name = translate(lower(regexp_replace(
                   trim(typed_name, :space), '\(([A-Z]{2,4},){3}[A-Z]{2,4}\)$', ''
               )), :space, '')
           ) AS retried
    FROM typed_outlet_names
)
SELECT file_path, sheet_name, typed_name,
       if(text IS NULL, 'EMPTY', coalesce(direct, retried, 'UNKNOWN')) AS outlet_code,
       CASE WHEN text IS NULL THEN 'empty'
            WHEN direct IS NOT NULL THEN 'exact'
            WHEN retried IS NOT NULL THEN 'retry'
            ELSE 'unknown'
       END AS match_kind
FROM tried
