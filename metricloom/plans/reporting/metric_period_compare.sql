WITH daily AS (
    SELECT day, region, unnest(['users', 'views', 'likes']) AS metric, unnest([users, views, likes]) AS value
    FROM (SELECT day, region, $feed_figures FROM ($feed_with_profiles) GROUP BY ALL)
)
SELECT d.*, d.value - y.value AS diff_day, diff_day / nullif(y.value, 0) AS change_day,
       d.value - w.value AS diff_week, diff_week / nullif(w.value, 0) AS change_week
FROM daily d
LEFT JOIN daily y ON y.region = d.region AND y.metric = d.metric AND y.day = d.day - 1
LEFT JOIN daily w ON w.region = d.region AND w.metric = d.metric AND w.day = d.day - 7
