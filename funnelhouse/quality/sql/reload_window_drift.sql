-- uses: enrolments_daily_load, enrolments_backfill, leads_daily_load, leads_backfill
WITH loaded AS (
    SELECT 'enrolments' AS table_name, inscricao_dt AS data_date, to_json(r) AS content FROM enrolments_daily_load r
    UNION ALL SELECT 'leads', dt_lead_dt, to_json(r) FROM leads_daily_load r
), source AS (
    SELECT 'enrolments' AS table_name, inscricao_dt AS data_date, to_json(r) AS content FROM enrolments_backfill r
    UNION ALL SELECT 'leads', dt_lead_dt, to_json(r) FROM leads_backfill r
)
SELECT table_name, data_date,
       count(*) FILTER (kind = 'loaded') AS loaded_rows, count(*) FILTER (kind = 'source') AS source_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows, count(*) FILTER (kind = 'stale') AS stale_rows
FROM (
    SELECT 'loaded' AS kind, * FROM loaded
    UNION ALL SELECT 'source', * FROM source
    UNION ALL SELECT 'missing', * FROM (FROM source EXCEPT ALL FROM loaded)
    UNION ALL SELECT 'stale', * FROM (FROM loaded EXCEPT ALL FROM source)
)
GROUP BY table_name, data_date
HAVING missing_rows + stale_rows > 0
