-- uses: trimmed_tenders
SELECT DISTINCT *, c_date::DATE AS business_date FROM trimmed_tenders
