-- uses: export_rows
SELECT flat.event_date AS event_date,
       CASE WHEN event_name <> 'purchase' THEN 'wrong_case'
            WHEN flat.transaction_id IS NOT NULL THEN 'loaded'
            WHEN id_parameter.int_value IS NOT NULL THEN 'integer_id'
            ELSE 'no_id' END AS outcome,
       count(*) AS events,
       count(flat.value) AS with_value,
       count(*) FILTER (flat.value IS NULL
           AND (value_parameter.float_value IS NOT NULL OR value_parameter.string_value IS NOT NULL)) AS value_ignored,
       count(DISTINCT user_pseudo_id) AS visitors
FROM export_rows
WHERE is_current AND is_final AND flat.event_date IS NOT NULL AND lower(event_name) = 'purchase'
GROUP BY 1, 2
