-- The channel funnel over each version of the events table.
-- uses: export_rows, ga_events_backfill, ga_events_daily_load
WITH versions AS (
    SELECT 'backfilled' AS version, * FROM ga_events_backfill
    UNION ALL
    SELECT 'loaded', * FROM ga_events_daily_load
    UNION ALL
    SELECT 'yesterday', unnest(flat) FROM export_rows WHERE NOT is_current AND is_final AND flat.event_date IS NOT NULL
    UNION ALL
    SELECT 'caught up', unnest(flat)
    FROM (SELECT *, least(flat.event_date + 4, DATE '2025-03-31') AS last_run FROM export_rows)
    WHERE is_current AND is_final AND flat.event_date BETWEEN DATE '2025-03-23' AND DATE '2025-03-31'
      AND table_suffix BETWEEN strftime(last_run - 4, '%Y%m%d') AND strftime(last_run, '%Y%m%d')
)
SELECT version, event_date AS event_dt, source || '/' || medium AS channel,
       count(*) FILTER (event_name = 'session_start') AS sessions,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'session_start') AS users,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS purchasers,
       count(DISTINCT transaction_id) FILTER (event_name = 'purchase') AS orders,
       purchasers / nullif(users, 0) AS conv_rate_users,
       orders / nullif(sessions, 0) AS conv_rate_sessions
FROM versions
WHERE event_name = 'session_start' OR (event_name = 'purchase' AND transaction_id IS NOT NULL)
GROUP BY version, event_dt, channel, if(source IS NULL OR medium IS NULL, event_name, '')
