-- uses: channel_events
SELECT *, purchasers / nullif(users, 0) AS conv_rate_users,
       (rank() OVER (PARTITION BY source, medium ORDER BY orders DESC))::INT AS rank_in_channel
FROM (
    SELECT source, medium, campaign, min(event_date) AS first_date, max(event_date) AS last_date,
           count(*) FILTER (is_session) AS sessions,
           count(DISTINCT user_pseudo_id) FILTER (is_session) AS users,
           count(DISTINCT user_pseudo_id) FILTER (event_name = 'generate_lead') AS lead_users,
           count(DISTINCT user_pseudo_id) FILTER (is_order) AS purchasers,
           count(DISTINCT transaction_id) FILTER (is_order) AS orders
    FROM channel_events
    GROUP BY source, medium, campaign
)
