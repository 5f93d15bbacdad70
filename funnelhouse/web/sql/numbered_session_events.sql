-- Each event of a known visitor with the number of its session.
-- uses: channel_events
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts) AS session_number
FROM (
    SELECT *, coalesce(
        event_ts > lag(event_ts) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts) + INTERVAL 30 MINUTE, true
    ) AS opens
    FROM channel_events
    WHERE user_pseudo_id IS NOT NULL
)
