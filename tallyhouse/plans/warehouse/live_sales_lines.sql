-- uses: clean_lines, clean_cancellations
SELECT source_database, store_name, sales_no, business_date, item_no, item_name, qty, sub_total,
       item_sub_total, disc_name, disc_amt, pro_disc_amt, svc_amt, tax_amt, take_away_item, c_date,
       order_datetime
FROM clean_lines
ANTI JOIN clean_cancellations USING (source_database, store_name, sales_no, business_date)
