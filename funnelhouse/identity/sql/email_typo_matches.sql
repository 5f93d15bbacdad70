-- DuckDB's levenshtein counts bytes, so it only narrows the search; the test on code points decides.
-- uses: enrolments_backfill, leads_backfill
WITH known AS (
    SELECT email_normalized AS l, count(*) AS lead_rows FROM leads_backfill WHERE email_normalized <> '' GROUP BY 1
), unmatched AS (
    SELECT email_normalized AS e, count(*) AS enrolment_rows
    FROM enrolments_backfill
    WHERE email_normalized <> '' AND email_normalized NOT IN (SELECT l FROM known)
    GROUP BY 1
), near AS MATERIALIZED (
    SELECT * FROM unmatched JOIN known ON length(e) BETWEEN length(l) - 1 AND length(l) + 1 AND levenshtein(e, l) <= 4
)
SELECT e AS enrolment_email, l AS lead_email, enrolment_rows, lead_rows
FROM near
WHERE list_bool_or(list_transform(range(length(e) + 1), lambda same:
    left(e, same) = left(l, same)
    AND (e[same + 2:] = l[same + 2:] OR e[same + 1:] = l[same + 2:] OR e[same + 2:] = l[same + 1:])))
