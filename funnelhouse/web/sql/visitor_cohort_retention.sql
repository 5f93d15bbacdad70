-- uses: ga_events_backfill
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT user_pseudo_id, date_trunc('week', min(event_date))::DATE AS cohort_week
        FROM ga_events_backfill
        WHERE user_pseudo_id IS NOT NULL
        GROUP BY user_pseudo_id
    )
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_pseudo_id) AS active_visitors, cohort_size, active_visitors / cohort_size AS retention
FROM ga_events_backfill JOIN cohorts USING (user_pseudo_id)
GROUP BY cohort_week, weeks_since, cohort_size
