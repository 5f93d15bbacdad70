-- uses: paid_channel_versions, top_channel_versions, first_contact_versions
WITH phases AS (
    FROM (VALUES ('before', 'yesterday'), ('after', 'loaded')) AS phases (phase, version)
), waits AS (
    SELECT version, brand_name, date_sub('second', first_contact_ts, inscricao_ts) AS seconds FROM first_contact_versions
)
SELECT phase, 'paid_channel_conversion_view' AS view_name, channel AS label, event_dt, sessions AS volume,
       conv_rate_users_30d AS figure
FROM phases JOIN paid_channel_versions USING (version)
UNION ALL
SELECT phase, 'top_channels_view', channel, NULL, users, rtrim(conv_rate_users_pct, '%')::DOUBLE
FROM phases JOIN top_channel_versions USING (version)
UNION ALL
SELECT phase, 'lead_to_enrolment_time_view', coalesce(brand_name, 'Others'), NULL, count(seconds),
       ((sum(seconds) + 18 * count(*)) // (36 * count(*)))::BIGINT / 100
FROM phases LEFT JOIN waits USING (version)
GROUP BY phase, ROLLUP (brand_name)
HAVING brand_name IS NOT NULL OR grouping(brand_name) = 1
