WITH banded AS (
    SELECT ts::DATE AS day, unnest([$age_band, 'all']) AS age_band, user_id, in_feed, action
    FROM ($activity) LEFT JOIN app_users USING (user_id)
),
user_days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY age_band, user_id ORDER BY day) AS days_away
    FROM (SELECT DISTINCT day, age_band, user_id FROM banded WHERE user_id IS NOT NULL)
)
SELECT b.day, b.age_band, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (days_away IS NULL) AS new_users,
       count(DISTINCT user_id) FILTER (days_away = 1) AS retained_users,
       (SELECT count(DISTINCT u.user_id) FROM user_days u
        WHERE u.age_band = b.age_band AND b.day - u.day BETWEEN 0 AND 6) AS users_7d,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr, count(*) FILTER (NOT in_feed) AS messages
FROM banded b LEFT JOIN user_days USING (day, age_band, user_id)
GROUP BY b.day, b.age_band
