-- uses: numbered_session_events
SELECT user_pseudo_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, session_number, count(*) AS events,
       count(*) FILTER (event_name = 'page_view') AS page_views,
       first(channel ORDER BY event_ts, channel) FILTER (channel IS NOT NULL) AS entry_channel,
       bool_or(is_order) AS purchased
FROM numbered_session_events
GROUP BY user_pseudo_id, session_number
