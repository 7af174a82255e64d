-- uses: journal_raw_lines, screened_journal_receipts, stock_master_load
WITH lines AS (
    SELECT l.*, service_charge, coalesce(listed.category, '') AS category_code,
           line_type = 'item' AND coalesce(
               if(listed.stock_code IS NULL, unpadded.order_type, listed.order_type) = 'DINE-IN', false
           ) AS is_dine_in,
           sum(discount) OVER receipt AS discounts, sum(amount) OVER receipt AS amounts
    FROM journal_raw_lines l
    JOIN screened_journal_receipts USING (file_path, header_row)
    LEFT JOIN stock_master_load listed ON listed.stock_code = item_no
    LEFT JOIN stock_master_load unpadded ON unpadded.stock_code = ltrim(item_no, '0')
    WHERE status = 'kept'
    WINDOW receipt AS (PARTITION BY file_path, header_row)
), discounted AS (
    SELECT *,
           if(line_type = 'item', greatest(if(amounts > 0, discounts * amount / amounts, 0), 0), discount)
               AS portion,
           greatest(if(amounts > 0, (amounts - discounts) * amount / amounts, amount), 0) AS base
    FROM lines
), served AS (
    SELECT *, sum(base) FILTER (is_dine_in) OVER (PARTITION BY file_path, header_row) AS bases
    FROM discounted
)
SELECT file_path, row_no, line_type, header_row, item_no, item_name, qty, tax_amt, category_code,
       if(category_code ILIKE '%TAKEAWAY%', 'Y', 'N') AS take_away_item,
       0 - portion AS disc_amt, portion AS pro_disc_amt,
       if(is_dine_in AND bases > 0, service_charge * base / bases, 0) AS svc_amt,
       amount + svc_amt AS sub_total, base + svc_amt AS item_sub_total
FROM served
