-- uses: numbered_session_events
SELECT user_pseudo_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
       count(*) FILTER (is_order) AS purchases
FROM numbered_session_events
GROUP BY user_pseudo_id, session_number
