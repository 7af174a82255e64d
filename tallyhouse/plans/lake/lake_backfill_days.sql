-- uses: clean_lines
SELECT source_database, business_date,
       coalesce(business_date BETWEEN '2025-01-03' AND '2025-01-12', false) AS rebuilt,
       count(*) FILTER (uploaded_at < '2025-01-10') AS rows_before,
       count(*) AS rows_after,
       coalesce(sum(sub_total), 0)::DECIMAL(18, 4) AS sub_total
FROM clean_lines
WHERE uploaded_at < '2025-01-10' OR business_date BETWEEN '2025-01-03' AND '2025-01-12'
GROUP BY ALL
