WITH feed AS (
    SELECT *, date_trunc('hour', ts) AS bucket FROM ($feed_with_profiles)
    WHERE day BETWEEN '2024-05-01' AND '2024-06-30'
),
grid AS (SELECT region, unnest((SELECT list(bucket) FROM ($hours))) AS bucket FROM (SELECT DISTINCT region FROM feed)),
series AS (
    SELECT region, unnest(['users', 'views', 'likes']) AS metric, bucket, unnest([users, views, likes]) AS value
    FROM (SELECT region, bucket, $feed_figures FROM grid LEFT JOIN feed USING (region, bucket) GROUP BY ALL)
),
baselines AS (
    SELECT *, CASE WHEN count(*) OVER earlier = 24 THEN quantile_cont(value, [0.25, 0.75]) OVER earlier END AS q
    FROM series
    WINDOW earlier AS (PARTITION BY region, metric ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (q), q[1] - 1.5 * (q[2] - q[1]) AS lower_bound, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound,
       value NOT BETWEEN lower_bound AND upper_bound AS is_anomaly
FROM baselines
