-- Every row of both exports, raw and flattened. flat.event_date is null where the date is unreadable.
WITH both_days AS (
    SELECT true AS is_current, * FROM ga_events
    UNION ALL
    SELECT false, * FROM ga_events_prev
), looked_up AS (
    SELECT *, list_transform(
        ['source', 'medium', 'campaign', 'utm_source', 'utm_medium', 'utm_campaign', 'transaction_id', 'value',
         'currency'],
        lambda wanted: list_filter(event_params, lambda entry: entry.key = wanted)[1].value) AS p
    FROM both_days
)
SELECT * EXCLUDE (p),
       regexp_full_match(table_suffix, '\d{8}') AS is_final,
       p[7] AS id_parameter,
       p[8] AS value_parameter,
       {
           event_date: CASE WHEN event_date LIKE '0000%' THEN NULL
                            WHEN regexp_full_match(event_date, '\d{8}|\d{4}-\d\d?-\d\d?')
                            THEN try_cast(regexp_replace(event_date, '^(\d{4})(\d\d)', '\1-\2-') AS DATE) END,
           event_ts: make_timestamp(event_timestamp),
           event_name: event_name,
           user_pseudo_id: user_pseudo_id,
           user_id: user_id,
           source: coalesce(traffic_source.source, p[1].string_value),
           medium: coalesce(traffic_source.medium, p[2].string_value),
           campaign: coalesce(traffic_source.name, p[3].string_value),
           utm_source: p[4].string_value,
           utm_medium: p[5].string_value,
           utm_campaign: p[6].string_value,
           transaction_id: p[7].string_value,
           value: coalesce(p[8].double_value, p[8].int_value),
           currency: p[9].string_value
       } AS flat
FROM looked_up
