-- uses: cleaned_crm_rows
SELECT celular, phone_raw, phone_digits, phone_e164, phone_hash FROM cleaned_crm_rows WHERE origin = 'crm_leads'
