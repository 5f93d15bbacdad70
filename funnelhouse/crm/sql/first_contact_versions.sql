-- First contacts over the backfilled tables, over the tables as the daily loads leave them, and a day earlier.
-- uses: enrolments_backfill, leads_backfill, enrolments_daily_load, leads_daily_load
SELECT e.version, e.business_key, coalesce(e.brand_name, 'Unknown') AS brand_name, e.inscricao_ts,
       min(t.dt_lead) AS first_contact_ts
FROM (SELECT 'backfilled' AS version, DATE '2025-03-31' AS as_of, * FROM enrolments_backfill
      UNION ALL SELECT 'loaded', DATE '2025-03-31', * FROM enrolments_daily_load
      UNION ALL SELECT 'yesterday', DATE '2025-03-30', * EXCLUDE (is_current)
                FROM cleaned_enrolments WHERE NOT is_current) e
JOIN (SELECT 'backfilled' AS version, * FROM leads_backfill
      UNION ALL SELECT 'loaded', * FROM leads_daily_load
      UNION ALL SELECT 'yesterday', * EXCLUDE (is_current) FROM cleaned_leads WHERE NOT is_current) t
  ON t.version = e.version AND t.dt_lead <= e.inscricao_ts
 AND (t.email_hash = e.email_hash OR t.phone_hash = e.phone_hash)
WHERE e.inscricao_dt BETWEEN as_of - 90 AND as_of AND t.dt_lead_dt >= as_of - 455
GROUP BY ALL
