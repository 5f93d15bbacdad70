-- uses: leads_backfill
SELECT lead_sk, min(dt_lead) OVER lead AS first_touch_ts, dt_lead AS last_touch_ts,
       count(DISTINCT dt_lead) OVER lead AS touches, complete_name, email_hash, phone_hash
FROM leads_backfill
WINDOW lead AS (PARTITION BY lead_sk)
QUALIFY row_number() OVER (
    PARTITION BY lead_sk ORDER BY dt_lead DESC, complete_name NULLS LAST, email_hash, phone_hash) = 1
