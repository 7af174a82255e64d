-- Each trading day's period in the four modes.
-- uses: sales_detail
UNPIVOT (
    SELECT business_date,
           strftime(business_date, '%Y-%m-%d') AS "Daily",
           strftime(business_date, '%G-W%V (')
               || strftime(date_trunc('week', business_date), '%-d/%-m~')
               || strftime(date_trunc('week', business_date) + INTERVAL 6 DAY, '%-d/%-m)') AS "Weekly",
           strftime(business_date, '%Y-%m') AS "Monthly",
           'Selected Period' AS "Period"
    FROM (SELECT DISTINCT business_date FROM sales_detail)
) ON "Daily", "Weekly", "Monthly", "Period" INTO NAME period_mode VALUE period
