-- uses: export_rows
WITH lagged AS (
    SELECT try_strptime(table_suffix, '%Y%m%d')::DATE - flat.event_date AS lag,
           event_name = 'purchase' AND flat.transaction_id IS NOT NULL AS is_order
    FROM export_rows
    WHERE is_current AND is_final AND flat.event_date IS NOT NULL
)
SELECT reload_dates, count(*) AS events_loaded, (SELECT count(*) FROM lagged) - count(*) AS events_lost,
       count(*) FILTER (is_order) AS purchases_loaded,
       (SELECT count(*) FROM lagged WHERE is_order) - count(*) FILTER (is_order) AS purchases_lost,
       count(*) / (SELECT count(*) FROM lagged) AS coverage
FROM (SELECT DISTINCT (lag + 1)::INT AS reload_dates FROM lagged) JOIN lagged ON lag >= 0 AND lag < reload_dates
GROUP BY reload_dates
