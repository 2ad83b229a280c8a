WITH active AS (
    SELECT DISTINCT event_date, partition_key
    FROM event_history
    WHERE event_type = 'user.activity' AND partition_key IS NOT NULL
)
SELECT event_date, count(*) AS daily_users, (
    SELECT count(DISTINCT partition_key)
    FROM active earlier
    WHERE earlier.event_date BETWEEN active.event_date - 6 AND active.event_date
) AS weekly_users
FROM active
GROUP BY event_date
