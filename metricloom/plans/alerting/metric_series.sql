WITH buckets AS (SELECT range AS bucket FROM range(TIMESTAMP '2024-05-01', TIMESTAMP '2024-07-01', INTERVAL 15 MINUTE)),
feed AS (
    SELECT bucket, $feed_figures
    FROM buckets LEFT JOIN (SELECT DISTINCT * FROM feed_actions) ON time_bucket(INTERVAL 15 MINUTE, ts) = bucket
    GROUP BY bucket
),
messenger AS (
    SELECT bucket, count(DISTINCT event_id) AS sent, count(DISTINCT sender_id) AS senders
    FROM buckets LEFT JOIN messages ON time_bucket(INTERVAL 15 MINUTE, ts) = bucket
    GROUP BY bucket
)
SELECT bucket, unnest(['feed_users', 'views', 'likes', 'ctr', 'messages', 'senders']) AS metric,
       unnest([users, views, likes, ctr, sent, senders]) AS value
FROM feed JOIN messenger USING (bucket)
