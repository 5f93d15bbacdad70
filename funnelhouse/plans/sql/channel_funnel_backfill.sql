-- uses: funnel_versions
SELECT * EXCLUDE (version) FROM funnel_versions WHERE version = 'backfilled'
