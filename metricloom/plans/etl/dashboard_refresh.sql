WITH activity AS (
    SELECT date_trunc('week', ts)::DATE AS week, user_id, action, is_message,
           coalesce(gender, 'unknown') AS g, coalesce(os, 'unknown') AS o, coalesce(region, 'unknown') AS r
    FROM (
        SELECT event_id, ts, user_id, action, false AS is_message FROM feed_actions
        UNION
        SELECT event_id, ts, sender_id, NULL, true FROM messages
    ) LEFT JOIN app_users USING (user_id)
)
SELECT week, grouping(g, o, r)::INT AS total_level,
       coalesce(g, 'all') AS gender, coalesce(o, 'all') AS os, coalesce(r, 'all') AS region,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (NOT is_message) AS feed_users,
       count(DISTINCT user_id) FILTER (is_message) AS senders,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr, count(*) FILTER (is_message) AS messages
FROM activity
GROUP BY week, CUBE (g, o, r)
