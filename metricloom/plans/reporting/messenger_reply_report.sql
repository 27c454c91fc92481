WITH sent AS (
    SELECT DISTINCT [least(sender_id, receiver_id), greatest(sender_id, receiver_id)] AS dialogue, ts, event_id, sender_id
    FROM messages
    WHERE sender_id <> receiver_id
), ordered AS (
    SELECT dialogue, ts::DATE AS day, row_number() OVER along = 1 AS opens,
        lead(sender_id) OVER along IS DISTINCT FROM sender_id AS ends_turn,
        CASE WHEN lead(sender_id) OVER along <> sender_id
            THEN (epoch_us(lead(ts) OVER along) - epoch_us(ts)) / 1e6 END AS wait
    FROM sent
    WINDOW along AS (PARTITION BY dialogue ORDER BY ts, event_id)
)
SELECT day, count(DISTINCT dialogue) AS dialogues, count(*) FILTER (opens) AS new_dialogues,
    count(*) FILTER (ends_turn) AS turns, count(wait) AS answered, answered / nullif(turns, 0) AS reply_rate,
    quantile_cont(wait, 0.5) AS median_wait_seconds, quantile_cont(wait, 0.9) AS p90_wait_seconds
FROM ordered
GROUP BY day
