WITH events AS (
    SELECT DISTINCT 'feed_actions' AS log_name, event_id, ts, user_id, received_at FROM feed_actions
    UNION ALL SELECT DISTINCT 'messages', event_id, ts, sender_id, received_at FROM messages
    UNION ALL SELECT DISTINCT 'app_events', event_id, ts, user_id, received_at FROM app_events
)
SELECT log_name, ts::DATE AS day, count(*) AS events, count(DISTINCT user_id) AS users,
    min(ts) AS first_ts, max(ts) AS last_ts, if(max(received_at) >= '2024-06-15', 2, 1) AS compacted_in_run
FROM events
GROUP BY ALL
