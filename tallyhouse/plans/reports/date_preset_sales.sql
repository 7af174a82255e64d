-- uses: sales_detail
WITH presets(preset, first_day, last_day) AS (
    VALUES ('today', '2025-01-10', '2025-01-10'),
           ('yesterday', '2025-01-09', '2025-01-09'),
           ('last_7_days', '2025-01-04', '2025-01-10'),
           ('last_30_days', '2024-12-12', '2025-01-10'),
           ('this_month', '2025-01-01', '2025-01-31'),
           ('last_month', '2024-12-01', '2024-12-31'),
           ('this_year', '2025-01-01', '2025-12-31'),
           ('last_year', '2024-01-01', '2024-12-31'),
           ('month_to_date', '2025-01-01', '2025-01-10'),
           ('this_week', '2025-01-06', '2025-01-12'),
           ('next_week', '2025-01-13', '2025-01-19'),
           ('since_friday', '2025-01-03', '2025-01-10'),
           ('saturday_to_sunday', '2025-01-04', '2025-01-12')
)
SELECT preset, first_day::DATE AS date_from, last_day::DATE AS date_to,
       count(sales_no) AS line_count,
       count(DISTINCT (source_database, store_name, sales_no, business_date))
           FILTER (sales_no IS NOT NULL) AS receipts,
       coalesce(sum(net_sales), 0)::DECIMAL(18, 4) AS net_sales
FROM presets LEFT JOIN sales_detail ON business_date BETWEEN first_day::DATE AND last_day::DATE
GROUP BY ALL
