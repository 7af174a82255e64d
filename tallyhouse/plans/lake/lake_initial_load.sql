-- uses: distinct_till_rows
SELECT table_name, source_database, dated::DATE AS lake_date,
       sum(copies)::BIGINT AS rows_read, count(*) AS rows_stored
FROM distinct_till_rows
GROUP BY ALL
