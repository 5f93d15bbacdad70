-- uses: parse_enrolment_times
SELECT if(datainscricao IS NULL, 'missing_time', 'unreadable_time') AS reason,
       regexp_replace(regexp_replace(datainscricao, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT businesskey) AS enrolments, min(datainscricao) AS example
FROM parse_enrolment_times
WHERE inscricao_ts IS NULL
GROUP BY reason, shape
