SELECT day, dimension, dimension_value, $feed_figures, count(DISTINCT post_id) AS posts
FROM (
    SELECT *, unnest(['gender', 'age', 'os']) AS dimension, unnest([gender, age_band, os]) AS dimension_value
    FROM ($feed_with_profiles)
)
WHERE day BETWEEN '2024-05-01' AND '2024-06-30'
GROUP BY ALL
