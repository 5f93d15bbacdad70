-- uses: cleaned_enrolments
WITH per_key AS (
    SELECT is_current, business_key, struct_pack(inscricao_ts, email_hash, phone_hash, brand_name) AS tracked
    FROM cleaned_enrolments
    WHERE business_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_current, business_key
        ORDER BY inscricao_ts DESC, email_hash, phone_hash, brand_name NULLS LAST) = 1
)
SELECT business_key, unnest(coalesce(today.tracked, yesterday.tracked)),
       CASE WHEN yesterday.tracked IS NULL THEN 'inserted' WHEN today.tracked IS NULL THEN 'deleted'
            WHEN today.tracked IS DISTINCT FROM yesterday.tracked THEN 'updated' ELSE 'initial' END AS last_change
FROM (FROM per_key WHERE is_current) today
FULL JOIN (FROM per_key WHERE NOT is_current) yesterday USING (business_key)
