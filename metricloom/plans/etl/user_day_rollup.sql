SELECT user_id, ts::DATE AS day, count(*) FILTER (role = 'feed view') AS views,
       count(*) FILTER (role = 'feed like') AS likes,
       count(*) FILTER (role = 'sender') AS messages_sent, count(*) FILTER (role = 'receiver') AS messages_received
FROM (
    SELECT event_id, ts, user_id, 'feed ' || action AS role FROM feed_actions
    UNION SELECT event_id, ts, sender_id, 'sender' FROM messages
    UNION SELECT event_id, ts, receiver_id, 'receiver' FROM messages
)
WHERE user_id IS NOT NULL
GROUP BY ALL
