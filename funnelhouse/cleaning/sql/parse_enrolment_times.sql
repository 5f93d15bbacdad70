-- uses: cleaned_crm_rows
SELECT businesskey, datainscricao, inscricao_ts, inscricao_dt FROM cleaned_crm_rows WHERE origin = 'crm_enrolments'
