-- uses: cleaned_crm_rows
SELECT coalesce(brand_name, 'Unknown') AS brand_name, date_trunc('month', inscricao_dt)::DATE AS enrolment_month,
       count(*) AS enrolments,
       count(*) FILTER (coalesce(complete_name, '') = '') AS missing_name,
       count(*) FILTER (coalesce(email_normalized, '') = '') AS missing_email,
       count(*) FILTER (email_normalized <> '' AND NOT email_is_valid) AS invalid_email,
       count(*) FILTER (phone_digits = '') AS missing_phone,
       count(*) FILTER (phone_digits <> '' AND phone_e164 IS NULL) AS invalid_phone,
       count(*) FILTER (coalesce(cpf, '') = '') AS missing_cpf,
       count(*) FILTER (email_is_valid OR phone_e164 IS NOT NULL) / count(*) AS reachable_rate
FROM cleaned_crm_rows
WHERE origin = 'crm_enrolments' AND inscricao_ts IS NOT NULL
GROUP BY 1, 2
