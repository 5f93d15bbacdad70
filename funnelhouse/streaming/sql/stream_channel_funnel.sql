-- uses: channel_funnel_backfill
SELECT * FROM channel_funnel_backfill
