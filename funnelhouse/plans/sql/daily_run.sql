-- uses: enrolments_daily_load, leads_daily_load, ga_purchases_daily_load, channel_funnel_daily_load
-- uses: paid_channel_versions, top_channel_versions, first_contact_versions
SELECT 'enrolments' AS output_name, count(*) AS row_count, count(*) FILTER (email_is_valid) AS check_total
FROM enrolments_daily_load
UNION ALL SELECT 'leads', count(*), count(DISTINCT lead_sk) FROM leads_daily_load
UNION ALL SELECT 'events', count(*), count(DISTINCT user_pseudo_id) FROM ga_events_daily_load
UNION ALL SELECT 'purchases', count(*), count(DISTINCT transaction_id) FROM ga_purchases_daily_load
UNION ALL SELECT 'channel_funnel', count(*), coalesce(sum(sessions), 0)::BIGINT FROM channel_funnel_daily_load
UNION ALL SELECT 'paid_channel_conversion_view', count(*), coalesce(sum(orders), 0)::BIGINT
          FROM paid_channel_versions WHERE version = 'loaded'
UNION ALL SELECT 'top_channels_view', count(*), coalesce(sum(purchasers), 0)::BIGINT
          FROM top_channel_versions WHERE version = 'loaded'
UNION ALL SELECT 'lead_to_enrolment_time_view', count(DISTINCT brand_name) + 1, count(*)
          FROM first_contact_versions WHERE version = 'loaded'
