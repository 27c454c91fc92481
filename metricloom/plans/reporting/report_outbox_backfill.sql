WITH reports AS (
    SELECT unnest(['feed', 'messenger']) AS kind, range::DATE AS period
    FROM range(DATE '2024-05-01', DATE '2024-07-01', INTERVAL 1 DAY)
),
activity AS (
    SELECT 'feed' AS kind, ts::DATE AS period, user_id, event_id FROM feed_actions
    UNION
    SELECT 'messenger', ts::DATE, sender_id, event_id FROM messages
)
SELECT kind, period, count(DISTINCT user_id) AS users, count(event_id) AS events,
       CASE WHEN period <= '2024-06-15' THEN 1 ELSE 2 END AS posted_in_run,
       sha256('["' || kind || '","' || period || '"]') AS message_id,
       concat_ws(chr(10), 'Daily ' || kind || ' report for ' || period,
                 'users: ' || users, 'events: ' || events) AS body
FROM reports LEFT JOIN activity USING (kind, period)
GROUP BY kind, period
