-- uses: trimmed_lines
SELECT DISTINCT *, c_date::DATE AS business_date FROM trimmed_lines
