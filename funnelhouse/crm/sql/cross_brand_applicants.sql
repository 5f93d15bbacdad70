-- uses: cleaned_crm_rows
WITH applied AS (
    SELECT *, count(*) OVER (PARTITION BY brand_name) AS applicants
    FROM (
        SELECT DISTINCT regexp_replace(cpf, '[^0-9]', '', 'g') AS applicant, brand_name
        FROM cleaned_crm_rows
        WHERE origin = 'crm_enrolments' AND brand_name IS NOT NULL
    )
    WHERE length(applicant) = 11 AND applicant <> repeat(applicant[1], 11)
)
SELECT a.brand_name AS brand_a, b.brand_name AS brand_b, a.applicants AS applicants_a, b.applicants AS applicants_b,
       count(*) AS shared_applicants, count(*) / (a.applicants + b.applicants - count(*)) AS overlap
FROM applied a JOIN applied b ON a.applicant = b.applicant AND a.brand_name < b.brand_name
GROUP BY 1, 2, 3, 4
