-- Feed actions and messages as one log without repeated rows.
SELECT ts, user_id, true AS in_feed, action FROM (SELECT DISTINCT * FROM feed_actions)
UNION ALL
SELECT ts, sender_id, false, NULL FROM (SELECT DISTINCT * FROM messages)
