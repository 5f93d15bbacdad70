-- uses: order_ledger
SELECT grain, upper(currency) AS currency,
       if(grain = 'currency', NULL, date_trunc('month', order_date)::DATE) AS order_month,
       if(grain = 'channel', channel, NULL) AS channel,
       count(*) AS orders, count(value) AS valued_orders, coalesce(sum(value), 0) AS revenue,
       revenue / nullif(valued_orders, 0) AS avg_order_value
FROM order_ledger, (VALUES ('channel'), ('month'), ('currency')) grains(grain)
GROUP BY 1, 2, 3, 4
