-- uses: cleaned_crm_rows
SELECT origin = 'crm_leads' AS is_current, lead_sk, complete_name, name_clean, first_name, last_name, email_raw,
       email_normalized, email_is_valid, email_hash, phone_raw, phone_digits, phone_e164, phone_hash, dt_lead,
       dt_lead_dt
FROM cleaned_crm_rows
WHERE dt_lead IS NOT NULL
