-- uses: enrolments_backfill, leads_backfill
WITH enrolled AS (SELECT * FROM enrolments_backfill WHERE inscricao_dt <= DATE '2025-03-31')
SELECT email_hash, max(dt_lead) AS last_touch_ts, count(DISTINCT dt_lead) AS touches
FROM (
    SELECT *, EXISTS (FROM enrolled e WHERE e.email_hash = t.email_hash)
              OR EXISTS (FROM enrolled e WHERE e.phone_e164 = t.phone_e164) AS has_enrolled
    FROM leads_backfill t
    WHERE email_is_valid AND dt_lead_dt <= DATE '2025-03-31'
)
GROUP BY email_hash
HAVING max(dt_lead_dt) >= DATE '2024-12-31' AND NOT bool_or(has_enrolled)
