-- Every order with every touch in its look-back window, or with nulls if it has none.
-- uses: order_ledger, channel_touches
SELECT o.transaction_id, o.order_ts, t.event_ts, t.channel
FROM order_ledger o
LEFT JOIN channel_touches t
  ON t.user_pseudo_id = o.user_pseudo_id AND t.event_ts BETWEEN o.order_ts - INTERVAL 720 HOUR AND o.order_ts
