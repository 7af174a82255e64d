-- uses: payment_cash_residual
SELECT source_database, business_date, payment_name,
       sum(allocated_amt)::DECIMAL(18, 4) AS allocated_amt
FROM payment_cash_residual
GROUP BY ALL
