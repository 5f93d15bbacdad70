-- uses: enrolments_backfill, leads_backfill
SELECT *, if(email_is_valid, 'e:' || email_normalized, NULL) AS email_key, 'p:' || phone_e164 AS phone_key
FROM (FROM leads_backfill UNION ALL BY NAME FROM enrolments_backfill)
