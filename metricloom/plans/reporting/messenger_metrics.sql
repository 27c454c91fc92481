SELECT grain, date_trunc(grain, ts)::DATE AS period_start, count(*) AS messages, count(DISTINCT sender_id) AS senders,
       count(DISTINCT receiver_id) AS receivers, count(*) / count(DISTINCT sender_id) AS messages_per_sender
FROM (SELECT DISTINCT *, unnest(['day', 'week', 'month']) AS grain FROM messages)
GROUP BY ALL
