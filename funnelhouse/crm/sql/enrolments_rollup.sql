-- uses: enrolments_backfill
SELECT (4 - bit_count(grouping(periodocaptacao, brand_name, dsmodalidade, uf)))::INT AS depth,
       periodocaptacao, brand_name, dsmodalidade, uf, count(*) AS row_count,
       count(DISTINCT business_key) AS enrolments,
       count(DISTINCT email_normalized) FILTER (email_is_valid) AS applicants
FROM (
    SELECT * REPLACE (
        nullif(upper(trim(periodocaptacao, ' ')), '') AS periodocaptacao,
        nullif(upper(trim(dsmodalidade, ' ')), '') AS dsmodalidade,
        nullif(upper(trim(uf, ' ')), '') AS uf)
    FROM enrolments_backfill
)
GROUP BY ROLLUP (periodocaptacao, brand_name, dsmodalidade, uf)
