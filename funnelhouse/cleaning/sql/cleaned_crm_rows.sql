-- Every row of the four CRM tables with all cleaned columns; origin names its table.
WITH all_rows AS (
    SELECT 'crm_enrolments' AS origin, * FROM crm_enrolments
    UNION ALL BY NAME SELECT 'crm_enrolments_prev' AS origin, * FROM crm_enrolments_prev
    UNION ALL BY NAME SELECT 'crm_leads' AS origin, * FROM crm_leads
    UNION ALL BY NAME SELECT 'crm_leads_prev' AS origin, * FROM crm_leads_prev
), parts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(dt_lead)) AS dt_lead),
           list_transform([nome, email, celular, dsmarca],
               lambda t: regexp_replace(t, '^[\pZ\s\x0b\x85]+|[\pZ\s\x0b\x85]+$', '', 'g')) AS trimmed,
           regexp_replace(coalesce(celular, ''), '[^0-9]', '', 'g') AS phone_digits,
           regexp_extract(datainscricao,
               '^[\s\x0b]*(\d{4}-\d\d?-\d\d?)(?:[T ](\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?'
               || '(?:Z| UTC|([+-])(\d\d)(?::([0-5]\d))?)?)?[\s\x0b]*$',
               ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS t
    FROM all_rows
), words AS (
    SELECT *, regexp_replace(trimmed[1], '\s+', ' ', 'g') AS collapsed,
           list_transform([t.h, t.m, t.s, rpad(t.fraction, 6, '0'), t.zone_h, t.zone_m],
               lambda digits: ('0' || digits)::BIGINT) AS n
    FROM parts
), derived AS (
    SELECT *,
           list_transform(
               [regexp_replace(lower(collapsed), '([ \[\](){}/|\\<>!?@"^#$&~_,.:;*%+-])', '\1' || chr(1), 'g'),
                regexp_replace(lower(trimmed[4]), '([\s\x0b\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-])', '\1' || chr(1), 'g')],
               lambda marked: array_to_string(
                   list_transform(string_split(marked, chr(1)), lambda word: upper(word[1:1]) || word[2:]), '')
           ) AS titled,
           CASE WHEN t.day >= '0001' AND n[1] < 24 AND n[2] < 60 AND n[3] < 60 AND n[5] * 60 + n[6] <= 840
                THEN try_cast(t.day AS DATE) + to_microseconds((n[1] * 3600 + n[2] * 60 + n[3]) * 1000000 + n[4])
                     - to_minutes(if(t.sign = '-', -1, 1) * (n[5] * 60 + n[6]))
           END AS inscricao_ts
    FROM words
)
SELECT * EXCLUDE (trimmed, collapsed, titled, t, n),
       businesskey::VARCHAR AS business_key,
       trimmed[1] AS complete_name,
       titled[1] AS name_clean,
       nullif(string_split(collapsed, ' ')[1], '') AS first_name,
       nullif(string_split(collapsed, ' ')[-1], '') AS last_name,
       trimmed[2] AS email_raw,
       lower(trimmed[2]) AS email_normalized,
       regexp_full_match(email_normalized, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}') AS email_is_valid,
       sha256(coalesce(email_normalized, '')) AS email_hash,
       trimmed[3] AS phone_raw,
       CASE WHEN length(phone_digits) IN (10, 11) THEN '+55' || phone_digits
            WHEN length(phone_digits) IN (12, 13) AND phone_digits LIKE '55%' THEN '+' || phone_digits
       END AS phone_e164,
       sha256(phone_digits) AS phone_hash,
       sha256(coalesce(cpf, '')) AS cpf_hash,
       sha256(concat(name_clean, '|', email_normalized, '|', phone_digits)) AS lead_sk,
       nullif(titled[2], '') AS brand_name,
       inscricao_ts::DATE AS inscricao_dt,
       dt_lead::DATE AS dt_lead_dt
FROM derived
