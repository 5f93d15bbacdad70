-- uses: funnel_versions
WITH totals AS (
    SELECT version, channel, sum(users)::BIGINT AS users, sum(purchasers)::BIGINT AS purchasers,
           ((20000 * sum(purchasers) + sum(users)) // nullif(2 * sum(users), 0))::BIGINT AS basis_points
    FROM funnel_versions
    WHERE event_dt + (version = 'yesterday')::INT BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    GROUP BY version, channel
)
SELECT version, channel, users, purchasers,
       printf('%d.%02d%%', basis_points // 100, basis_points % 100) AS conv_rate_users_pct
FROM totals
QUALIFY row_number() OVER (
    PARTITION BY version ORDER BY conv_rate_users_pct DESC NULLS LAST, purchasers DESC, channel NULLS LAST) <= 20
