-- uses: first_contact_per_enrolment
SELECT * FROM first_contact_per_enrolment
