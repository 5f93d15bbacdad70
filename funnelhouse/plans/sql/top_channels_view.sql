-- uses: top_channel_versions
SELECT * EXCLUDE (version) FROM top_channel_versions WHERE version = 'backfilled'
