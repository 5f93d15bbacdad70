-- uses: keyed_contacts, contact_identity_clusters
WITH assigned AS (
    SELECT c.*, coalesce(e.cluster_id, p.cluster_id) AS cluster_id, e.cluster_id IS NOT NULL AS has_email,
           p.cluster_id IS NOT NULL AS has_phone, coalesce(dt_lead, inscricao_ts) AS seen_ts
    FROM keyed_contacts c
    LEFT JOIN contact_identity_clusters e ON e.contact_key = c.email_key
    LEFT JOIN contact_identity_clusters p ON p.contact_key = c.phone_key
)
SELECT cluster_id,
       first(name_clean ORDER BY namesakes DESC, name_clean) FILTER (name_clean <> '') AS best_name,
       first(email_normalized ORDER BY seen_ts DESC, email_normalized) FILTER (has_email) AS best_email,
       first(phone_e164 ORDER BY seen_ts DESC, phone_e164) FILTER (has_phone) AS best_phone,
       count(dt_lead) AS touches, count(DISTINCT business_key) AS enrolments,
       min(dt_lead) AS first_touch_ts, min(inscricao_ts) AS first_enrolment_ts
FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id, name_clean) AS namesakes FROM assigned)
WHERE cluster_id IS NOT NULL
GROUP BY cluster_id
