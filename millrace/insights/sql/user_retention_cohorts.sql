-- uses: history_events
WITH activity AS (
    SELECT partition_key, event_date, min(event_date) OVER (PARTITION BY partition_key) AS cohort_date
    FROM history_events
    WHERE event_type = 'user.activity' AND partition_key IS NOT NULL
)
SELECT cohort_date, (event_date - cohort_date)::INTEGER AS days_since, count(DISTINCT partition_key) AS active_users,
    cohort_size, active_users / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_date, count(DISTINCT partition_key) AS cohort_size FROM activity GROUP BY cohort_date)
    USING (cohort_date)
GROUP BY cohort_date, days_since, cohort_size
