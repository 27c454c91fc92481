-- Each feed action once, with its user's profile labels.
SELECT f.*, CAST(ts AS DATE) AS day, coalesce(gender, 'unknown') AS gender, coalesce(os, 'unknown') AS os,
       coalesce(region, 'unknown') AS region, $age_band AS age_band
FROM (SELECT DISTINCT * FROM feed_actions) f LEFT JOIN app_users USING (user_id)
