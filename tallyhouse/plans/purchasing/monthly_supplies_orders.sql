-- uses: supplies_outlets, supplies_order_lines
SELECT file_path, outlet, supplier, item_pos, order_month,
       [
           day FOR day IN [order_month + n::INT FOR n IN range(7)]
           IF CASE supplier
               WHEN 'Ulmara' THEN true
               WHEN 'Quelbo' THEN isodow(day) <= 5
               ELSE list_contains(day_names, lower(strftime(day, '%a')))
                   OR (day - DATE '1899-12-30' - floor(day_number)) % 7 = 0
           END
       ][1] AS delivery_date,
       full_name, address, qty, amount
FROM supplies_order_lines
JOIN (
    SELECT *, last_day(saved_at) + 1 AS order_month,
           [lower(trim(piece, :space)[:3]) FOR piece IN string_split(day_text, '/')] AS day_names
    FROM supplies_outlets
) USING (file_path, outlet)
