-- uses: cleaned_enrolments
SELECT * EXCLUDE (is_current) FROM cleaned_enrolments WHERE is_current
