-- uses: supplier_file_match
WITH settings AS (
    SELECT row_id, nullif(trim(COLUMNS('sheet_name|col_'), :space), '') FROM supplier_config
), contacts AS (
    SELECT col_a AS supplier,
           coalesce(list(col_c ORDER BY row_id) FILTER (
               col_c IS NOT NULL AND coalesce(upper(col_b), 'TO') = 'TO'
           ), []) AS to_list,
           list_concat(
               coalesce(list(col_c ORDER BY row_id) FILTER (col_c IS NOT NULL AND col_b ILIKE 'CC'), []),
               ['ops@chain.example', 'buying@chain.example']
           ) AS copies
    FROM settings
    WHERE sheet_name = 'Suppliers'
    GROUP BY col_a
), wording AS (
    SELECT * FROM settings
    WHERE sheet_name = 'Email Templates' AND col_a = 'weekly'
    QUALIFY row_id = max(row_id) OVER ()
), mails AS (
    SELECT *, strftime(week_start, '%B') AS month, ((day(week_start) - 1) // 7 + 1)::VARCHAR AS week_no,
           [
               coalesce((SELECT col_b FROM wording), '{month_week}'),
               coalesce((SELECT col_c FROM wording), '')
           ] AS texts
    FROM supplier_file_match JOIN contacts USING (supplier)
    WHERE status = 'matched'
), filled AS (
    SELECT * REPLACE ([
        replace(replace(replace(replace(
            text, '{Month}', month), '{week_no}', week_no),
            '{month_week}', month || ' - Week ' || week_no), '{Supplier}', supplier)
        FOR text IN texts
    ] AS texts), [lower(address) FOR address IN copies] AS folded
    FROM mails
)
SELECT week_start, supplier, pack_name AS attachment, to_list,
       list_filter(copies, lambda address, n: list_position(folded, lower(address)) = n) AS cc_list,
       texts[1] AS subject, texts[2] AS body, len(to_list) > 0 AS is_ready
FROM filled
