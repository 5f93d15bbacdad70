-- uses: channel_events
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(15 * quarters) AS window_start, channel,
       count(*) FILTER (is_session) AS sessions, count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
       count(*) FILTER (is_order) AS purchases
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM channel_events)
GROUP BY window_start, channel
HAVING sessions + checkouts + purchases > 0
