-- uses: enrolments_backfill, leads_backfill
SELECT key_kind, key_hash, key_hash = sha256('') AS is_empty,
       count(DISTINCT nullif(name_clean, '')) AS distinct_names,
       count(dt_lead) AS lead_rows, count(inscricao_ts) AS enrolment_rows,
       lead_rows * enrolment_rows AS candidate_pairs
FROM (
    SELECT *, unnest(['email', 'phone']) AS key_kind, unnest([email_hash, phone_hash]) AS key_hash
    FROM (FROM leads_backfill UNION ALL BY NAME FROM enrolments_backfill)
)
GROUP BY key_kind, key_hash
HAVING distinct_names >= 5
