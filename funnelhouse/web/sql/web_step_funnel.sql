-- uses: channel_events, first_visits
WITH leads AS (
    SELECT *, (SELECT min(event_ts) FROM channel_events e WHERE e.user_pseudo_id = v.user_pseudo_id
               AND e.event_name = 'generate_lead' AND e.event_ts >= v.event_ts) AS lead_ts
    FROM first_visits v
), checkouts AS (
    SELECT *, (SELECT min(event_ts) FROM channel_events e WHERE e.user_pseudo_id = v.user_pseudo_id
               AND e.event_name = 'begin_checkout' AND e.event_ts >= v.lead_ts) AS checkout_ts
    FROM leads v
), purchases AS (
    SELECT *, (SELECT min(event_ts) FROM channel_events e WHERE e.user_pseudo_id = v.user_pseudo_id
               AND e.is_order AND e.event_ts >= v.checkout_ts) AS purchase_ts
    FROM checkouts v
)
SELECT channel, count(*) AS visitors, count(lead_ts) AS lead_visitors, count(checkout_ts) AS checkout_visitors,
       count(purchase_ts) AS purchase_visitors, purchase_visitors / visitors AS completion_rate
FROM purchases
GROUP BY channel
