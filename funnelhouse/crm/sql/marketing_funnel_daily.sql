-- uses: channel_events, order_ledger, enrolments_backfill, leads_backfill
WITH first_touches AS (
    SELECT min(dt_lead_dt) AS day FROM leads_backfill WHERE email_is_valid GROUP BY email_normalized
), first_applications AS (
    SELECT min(inscricao_dt) AS day FROM enrolments_backfill WHERE business_key IS NOT NULL GROUP BY business_key
)
SELECT funnel_date,
       (SELECT count(*) FROM channel_events WHERE is_session AND event_date = funnel_date) AS sessions,
       (SELECT count(*) FROM leads_backfill WHERE dt_lead_dt = funnel_date) AS lead_touches,
       (SELECT count(*) FROM first_touches WHERE day = funnel_date) AS new_leads,
       (SELECT count(*) FROM order_ledger WHERE order_date = funnel_date) AS web_orders,
       (SELECT count(*) FROM first_applications WHERE day = funnel_date) AS enrolments,
       (SELECT count(*) FROM first_applications WHERE funnel_date - day BETWEEN 0 AND 29)
           / (SELECT nullif(count(*), 0) FROM first_touches WHERE funnel_date - day BETWEEN 0 AND 29)
           AS enrolments_per_lead_30d
FROM (SELECT DATE '2025-01-01' + n::INT AS funnel_date FROM range(90) offsets(n))
