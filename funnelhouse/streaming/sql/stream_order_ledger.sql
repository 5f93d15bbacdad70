-- uses: order_ledger
SELECT * FROM order_ledger
