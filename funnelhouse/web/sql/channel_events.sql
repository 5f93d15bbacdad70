-- The events table with each event's channel, and whether it starts a session or reports an order.
-- uses: ga_events_backfill
SELECT *, source || '/' || medium AS channel, event_name = 'session_start' AS is_session,
       event_name = 'purchase' AND transaction_id IS NOT NULL AS is_order
FROM ga_events_backfill
