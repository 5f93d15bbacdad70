-- uses: lead_conversions
WITH durations AS (
    SELECT (coalesce(converted_ts::DATE, DATE '2025-03-31') - first_touch_ts::DATE)::INT AS days, converted_ts
    FROM lead_conversions
), steps AS (
    SELECT duration_days, count(*) AS at_risk, count(converted_ts) FILTER (days = duration_days) AS converted,
           count(*) FILTER (days = duration_days AND converted_ts IS NULL) AS censored
    FROM (SELECT DISTINCT days AS duration_days FROM durations) JOIN durations ON days >= duration_days
    GROUP BY duration_days
)
SELECT *, product(1 - converted / at_risk) OVER (ORDER BY duration_days) AS survival FROM steps
