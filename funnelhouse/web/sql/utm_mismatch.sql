-- uses: channel_events
WITH judged AS (
    SELECT channel, utm_source || '/' || utm_medium AS tags,
           CASE WHEN coalesce(utm_source, utm_medium) IS NULL THEN 'untagged'
                WHEN tags IS NULL THEN 'incomplete'
                WHEN utm_source = source AND utm_medium = medium THEN 'agreeing'
                WHEN lower(utm_source) = lower(source) AND lower(utm_medium) = lower(medium) THEN 'case_only'
                ELSE 'conflicting' END AS verdict
    FROM channel_events
    WHERE is_session
)
SELECT channel, count(*) AS sessions,
       count(*) FILTER (verdict = 'untagged') AS untagged,
       count(*) FILTER (verdict = 'incomplete') AS incomplete,
       count(*) FILTER (verdict = 'agreeing') AS agreeing,
       count(*) FILTER (verdict = 'case_only') AS case_only,
       count(*) FILTER (verdict = 'conflicting') AS conflicting,
       first(tags ORDER BY alike DESC, tags) FILTER (verdict = 'conflicting') AS top_conflict
FROM (SELECT *, count(*) OVER (PARTITION BY channel, verdict, tags) AS alike FROM judged)
GROUP BY channel
