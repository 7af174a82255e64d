-- The delivery date typed on each form, and whether anything was typed.
-- uses: form_sheets
SELECT file_path, sheet_name, supplier,
       date_text IS NOT NULL OR date_number IS NOT NULL OR date_time IS NOT NULL AS has_date,
       CASE
           WHEN date_number BETWEEN 1 AND 100000 THEN DATE '1899-12-30' + floor(date_number)::INT
           WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d\d?-[A-Za-z]{3}-\d{4}')
               THEN try_strptime(date_text, ['%Y-%m-%d', '%d-%b-%Y'])::DATE
           ELSE date_time::DATE
       END AS order_date
FROM form_sheets
