-- uses: distinct_till_rows
WITH first_sync AS (
    SELECT *, uploaded_at < '2025-01-10' AS is_early,
           max(dated) FILTER (uploaded_at < '2025-01-10')
               OVER (PARTITION BY table_name, source_database) AS high_water
    FROM distinct_till_rows
    WHERE table_name <> 'item_master'
), second_sync AS (
    SELECT *, high_water IS NULL OR coalesce(dated >= high_water - INTERVAL 24 HOUR, false) AS is_due
    FROM first_sync
)
SELECT table_name, source_database, high_water,
       count(*) FILTER (is_early) AS rows_before,
       coalesce(sum(copies) FILTER (is_due), 0)::BIGINT AS rows_fetched,
       count(*) FILTER (is_early OR is_due) AS rows_after,
       count(*) FILTER (NOT is_early AND NOT is_due) AS rows_missed
FROM second_sync
GROUP BY ALL
