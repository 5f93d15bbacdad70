-- uses: funnel_versions
WITH busy AS (
    SELECT * FROM funnel_versions
    WHERE event_dt >= DATE '2025-01-01' AND sessions > 200
      AND regexp_matches(lower(channel), 'facebook|fb|meta|instagram|tiktok|google|gads')
)
SELECT today.*,
       sum(earlier.purchasers) / nullif(sum(earlier.users), 0) AS conv_rate_users_30d,
       sum(earlier.orders) / sum(earlier.sessions) AS conv_rate_sessions_30d
FROM busy today
JOIN busy earlier ON earlier.version = today.version AND earlier.channel = today.channel
                 AND today.event_dt - earlier.event_dt BETWEEN 0 AND 29
GROUP BY ALL
