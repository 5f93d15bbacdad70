-- uses: funnel_versions
WITH sums AS (
    SELECT version, event_dt, channel, sum(sessions)::BIGINT AS sessions, sum(orders)::BIGINT AS orders
    FROM funnel_versions
    GROUP BY ALL
)
SELECT coalesce(b.event_dt, a.event_dt) AS event_dt, coalesce(b.channel, a.channel) AS channel,
       coalesce(b.sessions, 0) AS sessions_before, coalesce(a.sessions, 0) AS sessions_after,
       coalesce(b.orders, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after,
       CASE WHEN b.version IS NULL THEN 'new' WHEN a.version IS NULL THEN 'removed' ELSE 'restated' END AS change_type
FROM (FROM sums WHERE version = 'yesterday') b
FULL JOIN (FROM sums WHERE version = 'loaded') a ON a.event_dt = b.event_dt AND a.channel IS NOT DISTINCT FROM b.channel
WHERE sessions_before <> sessions_after OR orders_before <> orders_after
