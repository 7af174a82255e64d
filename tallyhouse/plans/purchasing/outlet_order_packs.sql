-- uses: dated_order_sheets, form_sheets, delivery_day_check, form_address_check
WITH taken AS (
    SELECT s.*, d.outlet_code, d.status IN ('wrong_day', 'unparseable') AS is_rejected,
           a.status AS address_status
    FROM form_sheets s
    JOIN dated_order_sheets USING (file_path, sheet_name)
    JOIN delivery_day_check d USING (file_path, sheet_name)
    LEFT JOIN form_address_check a USING (file_path, sheet_name)
    WHERE has_order AND s.folder = 'weekly'
), ranked AS (
    SELECT *, NOT is_rejected AND row_number() OVER (
        PARTITION BY week_start, outlet_code, supplier, is_rejected
        ORDER BY saved_at DESC, file_path DESC, sheet_no DESC
    ) = 1 AS is_packed
    FROM taken
)
SELECT week_start, outlet_code,
       coalesce(list(supplier ORDER BY supplier) FILTER (is_packed), []) AS suppliers,
       count(*) FILTER (is_rejected) AS rejected_sheets,
       count(*) FILTER (is_packed AND address_status = 'mismatch') AS address_errors,
       sum(if(is_packed, cell_count, 0))::BIGINT AS cell_count
FROM ranked
GROUP BY ALL
