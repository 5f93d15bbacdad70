-- uses: cleaned_crm_rows
SELECT email, email_raw, email_normalized, email_is_valid, email_hash
FROM cleaned_crm_rows
WHERE origin = 'crm_leads'
