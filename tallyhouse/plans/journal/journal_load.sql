-- uses: screened_journal_receipts, journal_line_allocation, journal_payments
WITH kept AS (
    SELECT * FROM screened_journal_receipts WHERE status = 'kept'
), mix AS (
    SELECT file_path, string_agg(payment_type || '=' || used, ', ' ORDER BY payment_type) AS mix
    FROM (SELECT file_path, payment_type, count(*) AS used FROM kept GROUP BY ALL)
    GROUP BY ALL
)
SELECT f.file_path, f.load_date, count(header_row) AS receipts,
       (SELECT count(*) FROM journal_line_allocation l WHERE l.file_path = f.file_path) AS line_count,
       (SELECT count(*) FROM journal_payments p WHERE p.file_path = f.file_path) AS payment_count,
       count(DISTINCT store_code) AS stores,
       min(receipt_date) AS first_date, max(receipt_date) AS last_date,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 4) AS total_amount,
       coalesce(any_value(mix.mix), '') AS payment_types
FROM (SELECT DISTINCT file_path, load_date FROM journal_rows) f
LEFT JOIN kept USING (file_path)
LEFT JOIN mix USING (file_path)
GROUP BY f.file_path, f.load_date
