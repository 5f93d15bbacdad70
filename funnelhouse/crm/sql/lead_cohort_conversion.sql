-- uses: lead_conversions
SELECT date_trunc('month', first_touch_ts)::DATE AS cohort_month, count(*) AS leads,
       count(*) FILTER (converted_ts <= first_touch_ts + INTERVAL 7 DAY) AS converted_7d,
       count(*) FILTER (converted_ts <= first_touch_ts + INTERVAL 30 DAY) AS converted_30d,
       count(*) FILTER (converted_ts <= first_touch_ts + INTERVAL 90 DAY) AS converted_90d,
       count(converted_ts) AS converted_ever, converted_30d / leads AS rate_30d
FROM lead_conversions
GROUP BY cohort_month
