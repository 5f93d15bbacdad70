-- uses: cleaned_crm_rows, keyed_contacts, contact_identity_clusters, ga_events_backfill
WITH typed AS (
    SELECT lower(regexp_replace(email, '^[\pZ\s\x0b\x85]+|[\pZ\s\x0b\x85]+$', '', 'g')) AS address,
           regexp_replace(celular, '[^0-9]', '', 'g') AS digits
    FROM erasure_requests
    WHERE coalesce(make_timestamp(epoch_us(requested_at))::DATE <= DATE '2025-03-31', true)
), asked AS (
    SELECT 'e:' || address AS contact_key FROM typed
    WHERE regexp_full_match(address, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}')
    UNION SELECT 'p:+55' || digits FROM typed WHERE length(digits) IN (10, 11)
    UNION SELECT 'p:+' || digits FROM typed WHERE length(digits) IN (12, 13) AND digits LIKE '55%'
), placeholders AS (
    SELECT unnest([email_key, phone_key]) FROM keyed_contacts EXCEPT SELECT contact_key FROM contact_identity_clusters
), erased_keys AS (
    (FROM asked EXCEPT FROM placeholders)
    UNION
    SELECT contact_key FROM contact_identity_clusters
    WHERE cluster_id IN (SELECT cluster_id FROM contact_identity_clusters JOIN asked USING (contact_key))
), crm AS (
    SELECT origin[5:] AS table_name, coalesce(dt_lead_dt, inscricao_dt) AS data_date, business_key,
           coalesce('e:' || email_normalized IN (FROM erased_keys) OR 'p:' || phone_e164 IN (FROM erased_keys), false)
               AS erased
    FROM cleaned_crm_rows WHERE origin IN ('crm_leads', 'crm_enrolments')
), orders AS (
    SELECT business_key FROM crm WHERE erased
), buyers AS (
    SELECT user_id, user_pseudo_id FROM ga_events_backfill WHERE transaction_id IN (FROM orders)
), browsers AS (
    SELECT user_pseudo_id FROM buyers
    EXCEPT
    SELECT user_pseudo_id FROM ga_events_backfill ANTI JOIN buyers USING (user_id) WHERE user_id IS NOT NULL
), web AS (
    SELECT *, coalesce(transaction_id IN (FROM orders) OR user_id IN (SELECT user_id FROM buyers)
                       OR user_pseudo_id IN (FROM browsers), false) AS erased
    FROM ga_events_backfill
), every_row AS (
    SELECT 'raw_' || table_name AS table_name, data_date, erased, NOT erased AS stays FROM crm
    UNION ALL SELECT table_name, data_date, erased, NOT erased FROM crm WHERE data_date IS NOT NULL
    UNION ALL SELECT 'events', event_date, erased, true FROM web
    UNION ALL SELECT 'purchases', event_date, erased, true FROM web
              WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
)
SELECT table_name, data_date, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (stays) AS rows_left
FROM every_row GROUP BY ALL
