-- uses: ga_events_backfill
SELECT * FROM ga_events_backfill
