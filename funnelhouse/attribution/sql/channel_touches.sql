-- uses: channel_events
SELECT DISTINCT user_pseudo_id, event_ts, channel
FROM channel_events
WHERE is_session AND user_pseudo_id IS NOT NULL AND channel IS NOT NULL
