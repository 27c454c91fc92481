WITH members AS (
    SELECT user_id, created_at::DATE AS cohort_day, coalesce(channel, 'unknown') AS channel,
           unnest(range(DATE '2024-07-01' - created_at::DATE)) AS age_days
    FROM app_users WHERE created_at >= '2024-05-01'
)
SELECT cohort_day, channel, age_days, count(*) AS cohort_size, count(day) AS active, active / cohort_size AS retention
FROM members m
LEFT JOIN (SELECT DISTINCT user_id, ts::DATE AS day FROM feed_actions) f
    ON f.user_id = m.user_id AND day = cohort_day + age_days::INT
GROUP BY cohort_day, channel, age_days
