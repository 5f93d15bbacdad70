-- uses: channel_events
WITH march AS (
    SELECT * FROM channel_events
    WHERE event_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND user_pseudo_id IS NOT NULL
), rates AS (
    SELECT channel, count(DISTINCT user_pseudo_id) AS users,
           count(DISTINCT (user_pseudo_id, event_date)) AS user_days,
           count(DISTINCT user_pseudo_id) FILTER (EXISTS (
               FROM march o
               WHERE o.is_order AND o.user_pseudo_id = s.user_pseudo_id AND o.channel IS NOT DISTINCT FROM s.channel
           )) AS purchasers
    FROM march s
    WHERE is_session
    GROUP BY channel
)
SELECT *, purchasers / users AS conv_rate, (rank() OVER (ORDER BY purchasers / users DESC))::INT AS rate_rank FROM rates
