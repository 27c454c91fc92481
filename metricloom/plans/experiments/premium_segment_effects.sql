WITH members AS (
    SELECT unnest(['gender', 'age', 'os', 'region']) AS dimension,
           coalesce(unnest([gender, $age_band, os, region]), 'unknown') AS segment, arm = 'test' AS in_test,
           revenue AS value
    FROM ($premium_users) LEFT JOIN app_users USING (user_id)
    WHERE arm IN ('control_1', 'control_2', 'test')
),
tests AS (
    SELECT dimension, segment, $two_samples, welch_t ** 2 AS f_stat, 1 AS df1, welch_df AS df2
    FROM members GROUP BY dimension, segment
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY p_value NULLS LAST) AS i, count(p_value) OVER () AS m FROM ($with_f_p_value)
)
SELECT dimension, segment, n0 AS n_control, n1 AS n_test, mean1 - mean0 AS diff, diff / nullif(mean0, 0) AS lift,
       p_value,
       CASE WHEN p_value IS NOT NULL THEN least(max((m - i + 1) * p_value) OVER (ORDER BY i), 1) END AS p_holm
FROM ordered
