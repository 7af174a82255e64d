-- Every journal store with its name, brand and number of current receipts.
-- uses: journal_current_receipts
SELECT r.store_code,
       coalesce((
           SELECT arg_max(trim(full_name, :space), row_id) FROM outlets o
           WHERE trim(o.store_code, :space) = r.store_code AND trim(full_name, :space) <> ''
       ), r.store_code) AS store_name,
       CASE r.store_code[1] WHEN '3' THEN 'alpha' WHEN '4' THEN 'gamma' ELSE 'beta' END AS brand,
       receipts
FROM (SELECT store_code, count(*) AS receipts FROM journal_current_receipts GROUP BY ALL) r
