-- uses: channel_events
SELECT user_pseudo_id, event_ts, channel
FROM channel_events
WHERE is_session AND user_pseudo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_ts, channel NULLS LAST) = 1
