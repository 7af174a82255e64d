-- uses: outlet_match_cascade, form_sheets, listed_outlets
SELECT file_path, sheet_name, m.outlet_code, form_address, address AS listed_address,
       CASE WHEN coalesce(form_address, '') = '' THEN 'no_address'
            WHEN regexp_replace(lower(form_address), '[^a-z0-9]', '', 'g')
                 = regexp_replace(lower(coalesce(address, '')), '[^a-z0-9]', '', 'g') THEN 'ok'
            ELSE 'mismatch'
       END AS status
FROM outlet_match_cascade m
JOIN form_sheets USING (file_path, sheet_name)
JOIN listed_outlets ON code = m.outlet_code
WHERE tier BETWEEN 1 AND 5
QUALIFY row_id = max(row_id) OVER (PARTITION BY file_path, sheet_name)
