-- uses: enrolments_backfill, leads_backfill
SELECT e.*, count(dt_lead) AS touches,
       count(*) FILTER (dt_lead >= inscricao_ts - INTERVAL 720 HOUR) AS touches_30d, max(dt_lead) AS last_touch_ts
FROM (SELECT DISTINCT business_key, inscricao_ts, email_hash, phone_hash FROM enrolments_backfill) e
LEFT JOIN (
    SELECT DISTINCT nullif(email_hash, sha256('')) AS email_hash, nullif(phone_hash, sha256('')) AS phone_hash, dt_lead
    FROM leads_backfill
) t ON t.dt_lead <= e.inscricao_ts AND (t.email_hash = e.email_hash OR t.phone_hash = e.phone_hash)
GROUP BY ALL
