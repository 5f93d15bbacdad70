-- uses: export_rows
SELECT flat.event_date AS event_date, event_name, count(*) AS events,
       count(*) FILTER (NOT is_final) AS provisional_events, count(DISTINCT user_pseudo_id) AS visitors
FROM export_rows
WHERE is_current AND flat.event_date IS NOT NULL
  AND (is_final OR (regexp_full_match(table_suffix, 'intraday_\d{8}')
                    AND right(table_suffix, 8) NOT IN (SELECT table_suffix FROM ga_events)))
GROUP BY 1, 2
