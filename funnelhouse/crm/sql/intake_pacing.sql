-- uses: enrolments_backfill
WITH firsts AS (
    SELECT periodocaptacao, brand_name, inscricao_dt
    FROM enrolments_backfill
    WHERE business_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY inscricao_ts, periodocaptacao, brand_name) = 1
)
SELECT d.*, count(*) FILTER (e.inscricao_dt = d.inscricao_dt) AS enrolments,
       count(*) FILTER (d.inscricao_dt - e.inscricao_dt BETWEEN 0 AND 6) AS last_7_days,
       count(*) FILTER (e.inscricao_dt <= d.inscricao_dt) AS cumulative, cumulative / count(*) AS share_of_total
FROM (SELECT DISTINCT * FROM firsts) d
JOIN firsts e ON e.periodocaptacao IS NOT DISTINCT FROM d.periodocaptacao
             AND e.brand_name IS NOT DISTINCT FROM d.brand_name
GROUP BY d.periodocaptacao, d.brand_name, d.inscricao_dt
