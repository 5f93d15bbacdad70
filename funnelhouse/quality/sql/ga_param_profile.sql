WITH entries AS (
    SELECT event_number, event_name, entry.key AS param_key, entry.value AS v,
           count(*) OVER (PARTITION BY event_number, entry.key) AS times_sent
    FROM (SELECT *, unnest(event_params) AS entry FROM (SELECT *, row_number() OVER () AS event_number FROM ga_events))
)
SELECT event_name, param_key,
       count(*) AS entries,
       count(DISTINCT event_number) AS events,
       count(DISTINCT event_number) FILTER (times_sent > 1) AS events_repeating,
       count(v.string_value) AS string_values,
       count(v.int_value) AS int_values,
       count(v.float_value) AS float_values,
       count(v.double_value) AS double_values,
       count(*) FILTER (v.string_value IS NULL AND coalesce(v.int_value, v.float_value, v.double_value) IS NULL)
           AS without_value,
       count(DISTINCT v.string_value) AS distinct_strings,
       max(length(v.string_value))::INT AS longest_string
FROM entries
GROUP BY event_name, param_key
