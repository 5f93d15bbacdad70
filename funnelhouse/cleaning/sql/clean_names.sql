-- uses: cleaned_crm_rows
SELECT nome, complete_name, name_clean, first_name, last_name FROM cleaned_crm_rows WHERE origin = 'crm_leads'
