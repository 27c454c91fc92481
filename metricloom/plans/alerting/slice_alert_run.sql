WITH counts AS (
    SELECT dimension, dimension_value, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket,
           count(DISTINCT user_id) FILTER (in_feed) AS feed_users, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes, count(*) FILTER (NOT in_feed) AS sent
    FROM (
        SELECT *, unnest(['gender', 'os', 'region', 'all']) AS dimension,
               coalesce(unnest([gender, os, region, 'all']), 'unknown') AS dimension_value
        FROM ($activity) LEFT JOIN app_users USING (user_id)
    )
    GROUP BY ALL
),
series AS (
    SELECT dimension, dimension_value, bucket, unnest(['feed_users', 'views', 'likes', 'messages']) AS metric,
           coalesce(unnest([feed_users, views, likes, sent]), 0) AS value
    FROM (SELECT DISTINCT dimension, dimension_value FROM counts)
    CROSS JOIN range(TIMESTAMP '2024-05-01', TIMESTAMP '2024-07-01', INTERVAL 15 MINUTE) quarters(bucket)
    LEFT JOIN counts USING (dimension, dimension_value, bucket)
),
anomalies AS (
    SELECT *, median(value) OVER same_time AS expected, CASE WHEN value > expected THEN 'up' ELSE 'down' END AS direction
    FROM series
    WINDOW same_time AS (
        PARTITION BY dimension, dimension_value, metric, bucket::TIME
        ORDER BY bucket ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY bucket >= '2024-05-08' AND abs(value - expected) > greatest(expected / 2, 15)
),
runs AS (
    SELECT *, bool_or(dimension = 'all') OVER (PARTITION BY metric, bucket, direction) AS app_wide,
           epoch(bucket) / 900
               - row_number() OVER (PARTITION BY dimension, dimension_value, metric, direction ORDER BY bucket) AS run
    FROM anomalies
)
SELECT dimension, dimension_value, metric, min(bucket) AS run_start, max(bucket) + INTERVAL 15 MINUTE AS run_end,
       direction, arg_min(value, bucket) AS value, arg_min(expected, bucket) AS expected,
       arg_min(app_wide, bucket) AS app_wide
FROM runs GROUP BY dimension, dimension_value, metric, direction, run
