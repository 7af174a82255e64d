-- uses: weekly_order_intake, weekday_order_sheets, order_form_lines, purchasing_config_load
WITH files AS (
    SELECT file_path, outlet_code
    FROM weekly_order_intake
    JOIN (SELECT DISTINCT content_id, file_path, week_start FROM form_cells) USING (content_id)
    QUALIFY row_number() OVER (
        PARTITION BY week_start, outlet_code ORDER BY received DESC, message_id DESC, file_path DESC
    ) = 1
), demand AS (
    SELECT week_start, trim(sheet_name, :space) AS supplier, product, product_alt, delivery_date,
           sum(qty) AS qty, count(DISTINCT outlet_code) AS outlet_count
    FROM files
    JOIN weekday_order_sheets USING (file_path)
    JOIN order_form_lines USING (file_path, sheet_name, week_start)
    WHERE has_order AND qty > 0
    GROUP BY ALL
)
SELECT *, lower(supplier) IN (
    SELECT lower(name) FROM purchasing_config_load WHERE dimension = 'contact'
) AS is_listed
FROM demand
