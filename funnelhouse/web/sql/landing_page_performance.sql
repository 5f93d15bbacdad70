-- uses: export_rows
WITH paged AS (
    SELECT unnest(flat), regexp_extract(
        list_filter(event_params, lambda entry: entry.key = 'page_location')[1].value.string_value, '^[^?#]*') AS page
    FROM export_rows
    WHERE is_current AND is_final AND flat.event_date IS NOT NULL AND user_pseudo_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts) AS session_number
    FROM (
        SELECT *, event_ts - INTERVAL 30 MINUTE > lag(event_ts) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts)
                  AS opens
        FROM paged
    )
), visits AS (
    SELECT first(page ORDER BY event_ts, page) FILTER (page IS NOT NULL) AS landing_page,
           bool_and(event_name IN ('session_start', 'page_view')) AND count(*) FILTER (event_name = 'page_view') <= 1
               AS bounced,
           bool_or(event_name = 'generate_lead') AS sent_form,
           bool_or(event_name = 'purchase' AND transaction_id IS NOT NULL) AS purchased
    FROM numbered
    GROUP BY user_pseudo_id, session_number
)
SELECT landing_page, count(*) AS sessions, count(*) FILTER (bounced) AS bounces,
       count(*) FILTER (sent_form) AS lead_sessions, count(*) FILTER (purchased) AS purchase_sessions,
       purchase_sessions / sessions AS conv_rate
FROM visits
GROUP BY landing_page
