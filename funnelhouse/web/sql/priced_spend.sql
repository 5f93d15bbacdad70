SELECT spend_date, source || '/' || medium AS channel, campaign,
       if(isfinite(cost), cost, NULL) * CASE upper(currency) WHEN 'BRL' THEN 1 WHEN 'USD' THEN 5.8 END AS cost_brl
FROM (SELECT DISTINCT * FROM ad_spend)
