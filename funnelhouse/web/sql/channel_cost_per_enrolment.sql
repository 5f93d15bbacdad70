-- uses: priced_spend, channel_events, enrolments_backfill
WITH orders AS (
    SELECT channel, campaign, transaction_id IN (SELECT business_key FROM enrolments_backfill) AS enrolled,
           if(isfinite(value), value, NULL) * CASE upper(currency) WHEN 'BRL' THEN 1 WHEN 'USD' THEN 5.8 END AS revenue
    FROM channel_events
    WHERE is_order
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY event_ts, event_date, user_pseudo_id, channel, currency, value, campaign) = 1
), facts AS (
    SELECT channel, campaign, cost_brl AS cost, cost_brl IS NULL AS unpriced FROM priced_spend
    UNION ALL BY NAME SELECT *, revenue IS NULL AS unpriced FROM orders
    UNION ALL BY NAME SELECT channel, campaign, user_pseudo_id FROM channel_events WHERE event_name = 'generate_lead'
)
SELECT if(grouping(campaign) = 1, 'channel', 'campaign') AS grain, channel, campaign,
       count(DISTINCT user_pseudo_id) AS leads,
       count(*) FILTER (enrolled) AS enrolments,
       round(coalesce(sum(cost), 0), 6) AS cost_brl,
       coalesce(sum(revenue), 0) AS revenue_brl,
       count(*) FILTER (unpriced) AS unpriced_rows,
       cost_brl / nullif(leads, 0) AS cost_per_lead,
       cost_brl / nullif(enrolments, 0) AS cost_per_enrolment,
       if(cost_brl > 0, revenue_brl / cost_brl, NULL) AS return_on_spend
FROM facts
GROUP BY GROUPING SETS ((channel, campaign), (channel))
