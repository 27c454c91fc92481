-- The app's main metrics for every hour, in long form.
SELECT metric, bucket, value
FROM (
    SELECT bucket, users::DOUBLE AS feed_users, views::DOUBLE AS views, likes::DOUBLE AS likes, ctr,
           messages::DOUBLE AS messages, senders::DOUBLE AS senders
    FROM (
        SELECT bucket, $feed_figures
        FROM ($hours) LEFT JOIN (SELECT DISTINCT * FROM feed_actions) ON date_trunc('hour', ts) = bucket
        GROUP BY bucket
    ) JOIN (
        SELECT bucket, count(DISTINCT event_id) AS messages, count(DISTINCT sender_id) AS senders
        FROM ($hours) LEFT JOIN messages ON date_trunc('hour', ts) = bucket
        GROUP BY bucket
    ) USING (bucket)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (feed_users, views, likes, ctr, messages, senders))
