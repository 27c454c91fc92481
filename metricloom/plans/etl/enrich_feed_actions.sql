SELECT event_id, ts, user_id, post_id, action, coalesce(gender, 'unknown') AS gender, age, $age_band AS age_band,
       coalesce(os, 'unknown') AS os
FROM feed_actions LEFT JOIN app_users USING (user_id)
