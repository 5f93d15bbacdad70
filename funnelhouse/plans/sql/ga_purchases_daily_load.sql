-- uses: ga_events_daily_load
SELECT * FROM ga_events_daily_load WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
