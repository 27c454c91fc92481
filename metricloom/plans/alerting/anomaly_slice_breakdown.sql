WITH counted AS (
    SELECT date_trunc('hour', ts) + to_days(days_back::INT) AS bucket, days_back, gender, os, region
    FROM (SELECT *, unnest(range(8)) AS days_back FROM ($feed_with_profiles) WHERE action = 'view')
),
anomalous AS (
    SELECT bucket, count(*) FILTER (days_back = 0) AS actual, count(*) FILTER (days_back > 0) AS past
    FROM counted WHERE bucket >= '2024-05-08' AND bucket < '2024-07-01'
    GROUP BY bucket HAVING 2 * abs(7 * actual - past) > past
)
SELECT bucket, dimension, dimension_value, count(*) FILTER (days_back = 0) AS views,
       count(*) FILTER (days_back > 0) / 7 AS expected, (views - expected) / (actual - past / 7) AS contribution
FROM (
    SELECT *, unnest(['gender', 'os', 'region']) AS dimension, unnest([gender, os, region]) AS dimension_value
    FROM counted
)
JOIN anomalous USING (bucket)
GROUP BY bucket, dimension, dimension_value, actual, past
