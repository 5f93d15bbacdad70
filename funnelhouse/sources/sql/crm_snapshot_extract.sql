SELECT * FROM crm_enrolments
