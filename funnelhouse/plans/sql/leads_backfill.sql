-- uses: cleaned_leads
SELECT * EXCLUDE (is_current) FROM cleaned_leads WHERE is_current
