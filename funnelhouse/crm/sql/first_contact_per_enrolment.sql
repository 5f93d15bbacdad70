-- uses: first_contact_versions
SELECT * EXCLUDE (version), date_sub('second', first_contact_ts, inscricao_ts) / 3600 AS hours_lead_to_inscricao
FROM first_contact_versions
WHERE version = 'backfilled'
