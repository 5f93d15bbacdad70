-- uses: order_touches
SELECT transaction_id,
       first(channel ORDER BY event_ts, channel) AS first_channel,
       last(channel ORDER BY event_ts, channel) AS last_channel,
       last(channel ORDER BY event_ts, channel) FILTER (channel <> '(direct)/(none)') AS last_non_direct_channel,
       count(channel) AS touches
FROM order_touches
GROUP BY transaction_id
