WITH series AS (
    SELECT * FROM ($hourly_series) WHERE metric IN ('views', 'likes', 'messages')
    UNION ALL
    SELECT 'users', bucket, count(DISTINCT user_id)
    FROM ($hours) LEFT JOIN ($service_use) ON date_trunc('hour', ts) = bucket
    GROUP BY bucket
)
SELECT metric, isodow(bucket)::INT AS weekday, hour(bucket)::INT AS hour, median(value) AS typical,
       max(value)::BIGINT AS peak
FROM series
GROUP BY ALL
