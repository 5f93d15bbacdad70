WITH sides AS (
    SELECT false AS is_new, * FROM crm_enrolments_prev
    UNION ALL
    SELECT true, * FROM crm_enrolments
), left_over AS (
    SELECT businesskey, count(*) FILTER (NOT is_new) AS rows_removed, count(*) FILTER (is_new) AS rows_added
    FROM (SELECT * FROM sides EXCEPT ALL SELECT * REPLACE (NOT is_new AS is_new) FROM sides)
    GROUP BY businesskey
), kinds AS (
    SELECT businesskey,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'deleted' END
               AS change_type
    FROM sides
    GROUP BY businesskey
), one_sided AS (
    SELECT DISTINCT businesskey, column_name
    FROM sides UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        nome, email, celular, cpf, dsmarca, idmarca, dsmodalidade, periodocaptacao, uf, municipio, datainscricao))
    GROUP BY businesskey, column_name, cell
    HAVING count(DISTINCT is_new) = 1
)
SELECT l.businesskey, change_type, rows_removed, rows_added,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (change_type = 'updated'), '')
           AS changed_columns
FROM left_over l
JOIN kinds k ON k.businesskey IS NOT DISTINCT FROM l.businesskey
LEFT JOIN one_sided o ON o.businesskey IS NOT DISTINCT FROM l.businesskey
GROUP BY ALL
