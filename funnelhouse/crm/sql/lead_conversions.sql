-- uses: enrolments_backfill, leads_backfill
SELECT *, (SELECT min(inscricao_ts) FROM enrolments_backfill e WHERE e.email_normalized = l.email_normalized
           AND inscricao_ts >= first_touch_ts AND inscricao_dt <= DATE '2025-03-31') AS converted_ts
FROM (
    SELECT email_normalized, min(dt_lead) AS first_touch_ts
    FROM leads_backfill
    WHERE email_is_valid AND dt_lead_dt <= DATE '2025-03-31'
    GROUP BY email_normalized
) l
