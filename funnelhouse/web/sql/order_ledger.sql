-- uses: channel_events
SELECT transaction_id, event_ts AS order_ts, event_date AS order_date, user_pseudo_id, channel, currency, value,
       count(*) OVER (PARTITION BY transaction_id) AS reports,
       max(event_ts) OVER (PARTITION BY transaction_id) AS last_report_ts
FROM channel_events
WHERE is_order
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY event_ts, event_date, user_pseudo_id, channel, currency, value) = 1
