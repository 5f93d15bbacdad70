-- uses: order_ledger, enrolments_backfill
SELECT coalesce(transaction_id, business_key) AS order_id,
       CASE WHEN business_key IS NULL THEN 'web_only' WHEN transaction_id IS NULL THEN 'crm_only' ELSE 'both' END
           AS status,
       order_ts, coalesce(reports, 0) AS web_reports, inscricao_ts, coalesce(n, 0) AS crm_rows,
       date_sub('second', inscricao_ts, order_ts) AS seconds_apart
FROM order_ledger
FULL JOIN (
    SELECT business_key, min(inscricao_ts) AS inscricao_ts, count(*) AS n
    FROM enrolments_backfill
    WHERE business_key IS NOT NULL
    GROUP BY business_key
) ON business_key = transaction_id
