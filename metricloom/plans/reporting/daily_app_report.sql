WITH days AS (SELECT unnest([DATE '2024-06-30', DATE '2024-06-29', DATE '2024-06-23']) AS day),
feed AS (
    SELECT day, $feed_figures, count(DISTINCT post_id) AS posts
    FROM days LEFT JOIN (SELECT DISTINCT * FROM feed_actions) ON ts::DATE = day GROUP BY day
),
messenger AS (
    SELECT day, count(DISTINCT sender_id) AS senders, count(DISTINCT receiver_id) AS receivers,
           count(DISTINCT event_id) AS messages, count(DISTINCT event_id) / nullif(senders, 0) AS messages_per_sender
    FROM days LEFT JOIN messages ON ts::DATE = day GROUP BY day
),
app AS (SELECT day, count(DISTINCT user_id) AS users FROM days LEFT JOIN ($service_use) ON ts::DATE = day GROUP BY day),
figures AS (
    SELECT day, 'feed' AS service, unnest(['users', 'views', 'likes', 'ctr', 'posts']) AS metric,
           unnest([users, views, likes, ctr, posts]) AS figure
    FROM feed
    UNION ALL
    SELECT day, 'messenger', unnest(['senders', 'receivers', 'messages', 'messages_per_sender']),
           unnest([senders, receivers, messages, messages_per_sender])
    FROM messenger
    UNION ALL
    SELECT day, 'app', 'users', users FROM app
)
SELECT max(day) AS day, service, metric,
       max(figure) FILTER (day = '2024-06-30') AS value,
       max(figure) FILTER (day = '2024-06-29') AS day_before,
       max(figure) FILTER (day = '2024-06-23') AS week_before,
       (value - day_before) / nullif(day_before, 0) AS change_day,
       (value - week_before) / nullif(week_before, 0) AS change_week
FROM figures GROUP BY service, metric
