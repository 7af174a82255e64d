-- uses: live_sales_lines
WITH totals AS (
    SELECT source_database, store_name, sales_no, business_date,
           sum(coalesce(sub_total, 0))::DECIMAL(18, 4) AS sub_total,
           sum(coalesce(item_sub_total, sub_total, 0))::DECIMAL(18, 4) AS item_sub_total,
           sum(coalesce(pro_disc_amt, 0))::DECIMAL(18, 4) AS pro_disc_amt,
           sum(coalesce(svc_amt, 0))::DECIMAL(18, 4) AS svc_amt,
           sum(coalesce(qty, 0))::DECIMAL(18, 4) AS qty,
           sum(coalesce(tax_amt, 0))::DECIMAL(18, 4) AS tax_all,
           coalesce(sum(tax_amt) FILTER (take_away_item = 'Y'), 0)::DECIMAL(18, 4) AS tax_takeaway,
           coalesce(bool_or(take_away_item = 'Y'), false) AS any_takeaway
    FROM live_sales_lines
    GROUP BY ALL
)
SELECT *,
       if(source_database = 'alpha', 'all_tax', 'takeaway_tax') AS net_rule,
       if(source_database = 'alpha', tax_all, tax_takeaway) AS tax_deducted,
       (sub_total - pro_disc_amt + svc_amt - tax_deducted)::DECIMAL(18, 4) AS net_sales
FROM totals
