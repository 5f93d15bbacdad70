-- uses: enrolments_backfill, leads_backfill
WITH waits AS (
    SELECT coalesce(e.brand_name, 'Unknown') AS brand_name,
           date_sub('second', min(t.dt_lead), e.inscricao_ts) / 3600 AS hours
    FROM enrolments_backfill e
    LEFT JOIN leads_backfill t
      ON t.dt_lead <= e.inscricao_ts AND t.dt_lead_dt >= DATE '2024-01-01'
     AND (t.email_normalized = nullif(e.email_normalized, '') OR t.phone_digits = nullif(e.phone_digits, ''))
    WHERE e.inscricao_dt BETWEEN DATE '2024-12-31' AND DATE '2025-03-31'
    GROUP BY 1, e.business_key, e.inscricao_ts
), sorted AS (
    SELECT brand_name, count(*) AS enrolments, count(hours) AS matched, list(hours ORDER BY hours NULLS LAST) AS hours
    FROM waits
    GROUP BY brand_name
)
SELECT brand_name, enrolments, matched, matched / enrolments AS match_rate,
       hours[(matched * 25 + 99) // 100] AS p25_hours, hours[(matched * 50 + 99) // 100] AS p50_hours,
       hours[(matched * 75 + 99) // 100] AS p75_hours, hours[(matched * 90 + 99) // 100] AS p90_hours
FROM sorted
