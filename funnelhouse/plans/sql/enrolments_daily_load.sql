-- uses: cleaned_enrolments
SELECT * EXCLUDE (is_current)
FROM cleaned_enrolments
WHERE is_current = (inscricao_dt BETWEEN DATE '2025-03-28' AND DATE '2025-03-31')
