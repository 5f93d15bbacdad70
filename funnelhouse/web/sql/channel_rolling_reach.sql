-- uses: channel_events
SELECT d.event_date AS event_dt, d.channel,
       count(DISTINCT e.user_pseudo_id) FILTER (e.is_session) AS users_30d,
       count(DISTINCT e.user_pseudo_id) FILTER (e.is_order) AS purchasers_30d,
       purchasers_30d / users_30d AS conv_rate_30d
FROM (SELECT DISTINCT event_date, channel FROM channel_events WHERE is_session AND user_pseudo_id IS NOT NULL) d
JOIN channel_events e ON e.channel = d.channel AND e.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date, d.channel
