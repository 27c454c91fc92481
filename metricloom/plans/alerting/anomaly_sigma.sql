WITH feed AS (
    SELECT *, date_trunc('hour', ts) AS bucket FROM ($feed_with_profiles)
    WHERE day BETWEEN '2024-05-01' AND '2024-06-30'
),
grid AS (SELECT os, unnest((SELECT list(bucket) FROM ($hours))) AS bucket FROM (SELECT DISTINCT os FROM feed)),
series AS (
    SELECT os, unnest(['users', 'views', 'likes', 'ctr']) AS metric, bucket, unnest([users, views, likes, ctr]) AS value
    FROM (SELECT os, bucket, $feed_figures FROM grid LEFT JOIN feed USING (os, bucket) GROUP BY ALL)
)
SELECT *, CASE WHEN count(value) OVER earlier = 24 THEN avg(value) OVER earlier END AS baseline_mean,
       CASE WHEN count(value) OVER earlier = 24 THEN stddev_samp(value) OVER earlier END AS baseline_sd,
       abs(value - baseline_mean) > 3 * baseline_sd + 1e-9 AS is_anomaly
FROM series
WINDOW earlier AS (PARTITION BY os, metric ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
