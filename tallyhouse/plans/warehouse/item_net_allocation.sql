-- uses: live_sales_lines, receipt_net_sales
WITH items AS (
    SELECT source_database, store_name, sales_no, business_date, item_name,
           sum(coalesce(qty, 0))::DECIMAL(18, 4) AS qty,
           sum(coalesce(disc_amt, 0))::DECIMAL(18, 4) AS disc_amt,
           max(disc_name) AS disc_name,
           max(order_datetime) AS order_datetime,
           coalesce(bool_or(take_away_item = 'Y'), false) AS is_takeaway,
           sum(coalesce(item_sub_total, sub_total, 0)) AS own_total
    FROM live_sales_lines
    GROUP BY ALL
), shared AS (
    SELECT i.*, r.item_sub_total = 0 AS is_zero, r.tax_deducted,
           r.sub_total - r.pro_disc_amt + r.svc_amt AS before_tax,
           own_total / nullif(r.item_sub_total, 0) AS share,
           own_total / nullif(sum(own_total) FILTER (is_takeaway) OVER receipt, 0) AS takeaway_share
    FROM items i
    JOIN receipt_net_sales r USING (source_database, store_name, sales_no, business_date)
    WINDOW receipt AS (PARTITION BY source_database, store_name, sales_no, business_date)
)
SELECT source_database, store_name, sales_no, business_date, item_name, qty, disc_amt, disc_name,
       order_datetime, is_takeaway,
       if(is_zero, 0, own_total)::DECIMAL(18, 4) AS item_sub_total,
       if(is_zero, 0, share)::DOUBLE AS item_share,
       if(is_zero, 0, share * before_tax - tax_deducted * CASE
           WHEN source_database = 'alpha' THEN share
           WHEN is_takeaway THEN coalesce(takeaway_share, 0)
           ELSE 0
       END)::DOUBLE AS item_net
FROM shared
