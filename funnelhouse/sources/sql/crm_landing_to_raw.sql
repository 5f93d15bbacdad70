WITH figures AS (
    SELECT 'crm_enrolments' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM crm_enrolments
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'crm_leads', *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM crm_leads
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count
FROM figures
