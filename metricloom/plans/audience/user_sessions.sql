WITH log AS (
    SELECT *, NOT in_feed AS is_message FROM ($activity)
    UNION ALL BY NAME
    SELECT ts, user_id, event_type FROM (SELECT DISTINCT * FROM app_events) WHERE event_type <> 'ad_click'
),
paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM log WHERE user_id IS NOT NULL
)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (is_message) AS messages, count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM paused)
GROUP BY user_id, session_no
