WITH units AS (
    SELECT arm, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM ($first_assignments) a LEFT JOIN (SELECT DISTINCT * FROM feed_actions WHERE ts < '2024-07-01') f
        ON f.user_id = a.user_id AND ts >= assigned_ts
    WHERE experiment = 'feed_ranker' AND arm IN ('control', 'test')
    GROUP BY a.user_id, arm
),
linearised AS (
    SELECT arm = 'test' AS in_test, sum(likes) OVER side / nullif(sum(views) OVER side, 0) AS overall,
           overall + (likes - overall * views) / avg(views) OVER side AS value
    FROM units
    WINDOW side AS (PARTITION BY arm)
),
tests AS (SELECT $two_samples, welch_t ** 2 AS f_stat, 1 AS df1, welch_df AS df2 FROM linearised)
SELECT n0 AS n_control, n1 AS n_test, mean0 AS mean_control, mean1 AS mean_test, mean1 - mean0 AS diff,
       welch_t AS t_stat, welch_df AS df, p_value
FROM ($with_f_p_value)
