WITH events AS (
    SELECT user_id, ts, 'feed_actions' AS log, event_id, 'feed:' || action AS step FROM feed_actions
    UNION SELECT sender_id, ts, 'messages', event_id, 'message' FROM messages
    UNION SELECT user_id, ts, 'app_events', event_id, 'app:' || event_type FROM app_events WHERE event_type <> 'ad_click'
), ordered AS (
    SELECT user_id, step, row_number() OVER along AS place,
        CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER along) <= 1800000000 THEN lag(step) OVER along END AS previous
    FROM events
    WHERE user_id IS NOT NULL
    WINDOW along AS (PARTITION BY user_id ORDER BY ts, log, event_id)
), steps AS (
    SELECT *, count(*) FILTER (previous IS NULL) OVER (PARTITION BY user_id ORDER BY place) AS session_no
    FROM ordered
    WHERE step IS DISTINCT FROM previous
), yielded AS (
    SELECT user_id, session_no, 'path' AS kind, string_agg(step, '>' ORDER BY place) AS step_sequence
    FROM steps GROUP BY ALL
    UNION SELECT user_id, session_no, 'transition', previous || '>' || step FROM steps WHERE previous IS NOT NULL
    UNION SELECT user_id, session_no, 'exit', arg_max(step, place) FROM steps GROUP BY ALL
), counts AS (
    SELECT kind, step_sequence, count(*) AS sessions, count(DISTINCT user_id) AS users FROM yielded GROUP BY ALL
)
SELECT *, sessions / (SELECT count(*) FROM steps WHERE previous IS NULL) AS share,
    rank() OVER (PARTITION BY kind ORDER BY sessions DESC) AS sequence_rank
FROM counts
WHERE kind <> 'path' OR sessions > 1
