-- uses: export_rows
SELECT unnest(flat) FROM export_rows WHERE is_current AND is_final AND flat.event_date IS NOT NULL
