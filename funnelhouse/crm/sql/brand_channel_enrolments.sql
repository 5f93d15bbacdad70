-- uses: order_ledger, enrolments_backfill
SELECT *, enrolments / sum(enrolments) OVER (PARTITION BY brand_name) AS share_of_brand
FROM (
    SELECT coalesce(brand_name, 'Unknown') AS brand_name,
           if(transaction_id IS NULL, '(untracked)', channel) AS channel, count(*) AS enrolments
    FROM (
        SELECT * FROM enrolments_backfill
        WHERE business_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY inscricao_ts, brand_name NULLS LAST) = 1
    )
    LEFT JOIN order_ledger ON transaction_id = business_key
    WHERE inscricao_dt BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    GROUP BY 1, 2
)
