-- uses: channel_funnel_backfill
WITH every_day AS (
    SELECT days.event_dt, channels.channel, coalesce(f.sessions, 0) AS sessions
    FROM (SELECT DATE '2025-01-01' + n::INT AS event_dt FROM range(-14, 90) offsets(n)) days
    CROSS JOIN (
        SELECT DISTINCT channel FROM channel_funnel_backfill
        WHERE channel IS NOT NULL AND sessions > 0 AND event_dt BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    ) channels
    LEFT JOIN channel_funnel_backfill f ON f.event_dt = days.event_dt AND f.channel = channels.channel
)
SELECT *, median(sessions) OVER (
              PARTITION BY channel ORDER BY event_dt ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN sessions > 2 * baseline + 20 THEN 'spike' WHEN baseline > 2 * sessions + 20 THEN 'drop'
            ELSE 'normal' END AS flag
FROM every_day
QUALIFY event_dt >= DATE '2025-01-01'
