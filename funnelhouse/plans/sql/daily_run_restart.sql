-- uses: enrolments_daily_load, leads_daily_load, ga_purchases_daily_load, channel_funnel_daily_load
SELECT table_name, data_date, count(*) AS row_count
FROM (
    SELECT 'enrolments' AS table_name, inscricao_dt AS data_date FROM enrolments_daily_load
    UNION ALL SELECT 'leads', dt_lead_dt FROM leads_daily_load
    UNION ALL SELECT 'events', event_date FROM ga_events_daily_load
    UNION ALL SELECT 'purchases', event_date FROM ga_purchases_daily_load
    UNION ALL SELECT 'channel_funnel', event_dt FROM channel_funnel_daily_load
)
GROUP BY ALL
