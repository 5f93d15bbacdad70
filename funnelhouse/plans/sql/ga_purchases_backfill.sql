-- uses: ga_events_backfill
SELECT * FROM ga_events_backfill WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
