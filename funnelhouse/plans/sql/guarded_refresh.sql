-- uses: cleaned_enrolments, cleaned_leads, export_rows
WITH held AS (
    SELECT 'landing' AS target, true AS is_current, businesskey::VARCHAR AS id FROM crm_enrolments
    UNION ALL SELECT 'landing', false, businesskey::VARCHAR FROM crm_enrolments_prev
    UNION ALL SELECT 'enrolments', is_current, business_key FROM cleaned_enrolments
    UNION ALL SELECT 'leads', is_current, lead_sk FROM cleaned_leads
    UNION ALL SELECT 'events', is_current, flat.user_pseudo_id FROM export_rows
              WHERE is_final AND flat.event_date IS NOT NULL
), attempts AS (
    SELECT target, unnest(['renamed', 'incomplete', 'interrupted', 'reordered']) AS delivery,
           unnest(['refused', 'refused', 'failed', 'published']) AS outcome, unnest([renamed, absent]) AS missing_field
    FROM (VALUES ('landing', NULL, NULL), ('enrolments', 'datainscricao', 'email'), ('leads', 'dt_lead', 'email'),
                 ('events', 'table_suffix', 'traffic_source.medium')) AS targets (target, renamed, absent)
)
SELECT attempts.*, count(held.target) AS row_count, count(DISTINCT id) AS distinct_ids
FROM attempts LEFT JOIN held ON held.target = attempts.target AND is_current = (outcome = 'published')
WHERE outcome != 'refused' OR missing_field IS NOT NULL
GROUP BY ALL
