WITH observations AS (
    SELECT experiment AS key_1, unnest(['gender', 'os', 'region', 'channel']) AS key_2, arm AS a,
           coalesce(unnest([gender, os, region, channel]), 'unknown') AS b
    FROM ($first_assignments) LEFT JOIN app_users USING (user_id)
),
tests AS ($independence_tests)
SELECT key_1 AS experiment, key_2 AS attribute, n AS users, chi_square, df, p_value, p_value >= 0.05 AS balanced
FROM ($with_chi_square_p_value)
