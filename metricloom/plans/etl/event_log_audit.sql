SELECT log_name, received_at::DATE AS arrival_day, count(*) AS raw_rows, count(DISTINCT event_id) AS events,
       raw_rows - events AS repeats,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS no_user,
       count(DISTINCT event_id) FILTER (received_at > ts + INTERVAL 2 HOUR) AS late,
       count(DISTINCT event_id) FILTER (ts > received_at) AS clock_ahead,
       floor(max(epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT AS max_delay_seconds
FROM (
    SELECT 'feed_actions' AS log_name, event_id, ts, user_id, received_at FROM feed_actions
    UNION ALL SELECT 'messages', event_id, ts, receiver_id, received_at FROM messages
    UNION ALL SELECT 'app_events', event_id, ts, user_id, received_at FROM app_events
)
GROUP BY log_name, arrival_day
