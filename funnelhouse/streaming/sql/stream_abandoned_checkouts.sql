-- uses: channel_events
SELECT user_pseudo_id, event_ts AS checkout_ts, min(channel) AS channel
FROM channel_events c
WHERE event_name = 'begin_checkout' AND user_pseudo_id IS NOT NULL
  AND event_ts + INTERVAL 24 HOUR < (SELECT max(event_ts) FROM channel_events)
  AND NOT EXISTS (
      FROM channel_events p
      WHERE p.event_name = 'purchase' AND p.user_pseudo_id = c.user_pseudo_id
        AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 24 HOUR)
GROUP BY user_pseudo_id, checkout_ts
