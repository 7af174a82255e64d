-- The name typed on each visible form, as it stands and trimmed in lower case.
-- uses: form_sheets
SELECT file_path, sheet_name, typed_name, nullif(lower(trim(typed_name, :space)), '') AS text
FROM form_sheets
WHERE is_visible
