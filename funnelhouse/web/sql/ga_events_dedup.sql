-- uses: export_rows
SELECT unnest(flat), first_shard, copies
FROM (
    SELECT flat, min(table_suffix) AS first_shard, count(*) AS copies
    FROM export_rows
    WHERE is_current AND is_final AND flat.event_date IS NOT NULL
    GROUP BY flat, event_date, traffic_source, event_params
)
