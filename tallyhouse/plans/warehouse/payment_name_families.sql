-- uses: clean_tenders
SELECT source_database, name AS payment_name,
       CASE
           WHEN name LIKE '%AMEX%' THEN 'AMEX'
           WHEN name LIKE '%MASTER%' OR name LIKE '%MC%' THEN 'MASTER CARD'
           WHEN name LIKE '%VISA%' THEN 'VISA'
           WHEN name LIKE '%VOUCHER%' THEN 'VOUCHER'
           WHEN name LIKE '%DBS%' OR name LIKE '%MAX%' THEN 'DBS MAX'
           WHEN name LIKE '%NETS%' THEN 'NETS'
           WHEN name LIKE '%GRAB%' THEN 'GRABPAY'
           WHEN name LIKE '%TOUCH%' THEN 'TOUCH N GO'
           WHEN name LIKE '%BANK%' OR name LIKE '%TRANSFER%' THEN 'BANK TRANSFER'
           WHEN name LIKE '%EWALLET%' THEN 'EWALLET'
           WHEN name LIKE '%CASH%' THEN 'CASH'
           ELSE name
       END AS family,
       count(*) AS tender_count, sum(coalesce(tender_amt, 0))::DECIMAL(18, 4) AS tender_amt
FROM (SELECT *, coalesce(nullif(upper(payment_name), ''), 'UNKNOWN') AS name FROM clean_tenders)
GROUP BY ALL
