WITH units AS (
    SELECT user_id, arm = 'test' AS in_test, count(DISTINCT event_id) FILTER (ts < assigned_ts) AS earlier,
           count(DISTINCT event_id) FILTER (ts >= assigned_ts) AS later
    FROM ($first_assignments)
    LEFT JOIN (FROM feed_actions WHERE action = 'like' AND ts < '2024-07-01') USING (user_id)
    WHERE experiment = 'feed_ranker' AND arm IN ('control', 'test')
    GROUP BY ALL
),
adjusted AS (
    SELECT in_test, coalesce(covar_pop(later, earlier) OVER () / nullif(var_pop(earlier) OVER (), 0), 0) AS slope,
           later - slope * (earlier - avg(earlier) OVER ()) AS value
    FROM units
),
tests AS (SELECT $two_samples, welch_t ** 2 AS f_stat, 1 AS df1, welch_df AS df2 FROM adjusted)
SELECT n0 AS n_control, n1 AS n_test, mean0 AS mean_control, mean1 AS mean_test, mean1 - mean0 AS diff,
       welch_t AS t_stat, welch_df AS df, p_value
FROM ($with_f_p_value)
