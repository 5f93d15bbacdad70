-- Each visitor's channels up to their first order, with neighbouring repeats collapsed.
-- uses: order_ledger, channel_touches
SELECT user_pseudo_id, converted, list(channel ORDER BY event_ts, channel) AS channels
FROM (
    SELECT t.*, first_order_ts IS NOT NULL AS converted
    FROM channel_touches t
    LEFT JOIN (SELECT user_pseudo_id, min(order_ts) AS first_order_ts FROM order_ledger GROUP BY 1)
        USING (user_pseudo_id)
    WHERE first_order_ts IS NULL OR event_ts <= first_order_ts
    QUALIFY channel IS DISTINCT FROM lag(channel) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts, channel)
)
GROUP BY user_pseudo_id, converted
