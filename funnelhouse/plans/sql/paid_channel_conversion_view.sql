-- uses: paid_channel_versions
SELECT * EXCLUDE (version) FROM paid_channel_versions WHERE version = 'backfilled'
