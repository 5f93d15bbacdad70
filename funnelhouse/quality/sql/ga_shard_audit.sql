-- uses: export_rows
SELECT table_suffix, shard_date, is_final,
       count(*) AS row_count,
       count(*) FILTER (flat.event_date IS NULL) AS bad_dates,
       count(*) FILTER (shard_date - flat.event_date < 0) AS early_rows,
       count(*) FILTER (shard_date - flat.event_date BETWEEN 1 AND 4) AS late_rows,
       count(*) FILTER (shard_date - flat.event_date > 4) AS too_late_rows,
       count(*) - count(DISTINCT (
           event_date, event_timestamp, event_name, user_pseudo_id, user_id, traffic_source, event_params
       )) AS repeated_rows
FROM (
    SELECT *, try_strptime(regexp_extract(table_suffix, '^(?:intraday_)?(\d{8})$', 1), '%Y%m%d')::DATE AS shard_date
    FROM export_rows
    WHERE is_current
)
GROUP BY table_suffix, shard_date, is_final
