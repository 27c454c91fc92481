SELECT user_id, ts, 'feed' AS service FROM feed_actions WHERE user_id IS NOT NULL
UNION ALL
SELECT sender_id, ts, 'messenger' FROM messages
