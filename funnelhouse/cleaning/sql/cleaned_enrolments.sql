-- uses: cleaned_crm_rows
SELECT origin = 'crm_enrolments' AS is_current, business_key, complete_name, name_clean, first_name, last_name,
       email_normalized, email_is_valid, phone_raw, phone_digits, phone_e164, email_hash, phone_hash, cpf_hash,
       brand_name, idmarca, dsmodalidade, periodocaptacao, uf, municipio, inscricao_ts, inscricao_dt
FROM cleaned_crm_rows
WHERE inscricao_ts IS NOT NULL
