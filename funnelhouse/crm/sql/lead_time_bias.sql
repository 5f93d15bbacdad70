-- uses: enrolments_backfill, leads_backfill
WITH waits AS (
    SELECT coalesce(e.brand_name, 'Unknown') AS brand_name, date_sub('second', min(dt_lead), inscricao_ts) AS shown,
           date_sub('second', min(dt_lead) FILTER (
               t.email_normalized = nullif(e.email_normalized, '') OR t.phone_digits = nullif(e.phone_digits, '')
           ), inscricao_ts) AS genuine
    FROM enrolments_backfill e
    JOIN leads_backfill t ON dt_lead <= inscricao_ts AND (t.email_hash = e.email_hash OR t.phone_hash = e.phone_hash)
    WHERE inscricao_dt BETWEEN DATE '2024-12-31' AND DATE '2025-03-31' AND dt_lead_dt >= DATE '2024-01-01'
    GROUP BY 1, business_key, inscricao_ts
)
SELECT brand_name, count(*) AS matched, count(*) - count(genuine) AS invented,
       count(*) FILTER (shown > genuine) AS backdated, avg(shown) / 3600 AS avg_hours_shown,
       avg(genuine) / 3600 AS avg_hours_real
FROM waits
GROUP BY brand_name
