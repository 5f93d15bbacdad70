-- uses: cleaned_leads
SELECT * EXCLUDE (is_current)
FROM cleaned_leads
WHERE is_current = (dt_lead_dt BETWEEN DATE '2025-03-28' AND DATE '2025-03-31')
