-- uses: trimmed_cancellations
SELECT DISTINCT *, c_date::DATE AS business_date FROM trimmed_cancellations
