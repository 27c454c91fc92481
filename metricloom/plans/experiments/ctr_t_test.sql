WITH samples AS (
    SELECT $two_samples
    FROM (
        SELECT arm = 'test' AS in_test, ctr AS value
        FROM ($viewer_ctr) WHERE experiment = 'feed_ranker' AND arm IN ('control', 'test')
    )
),
methods AS (
    SELECT *, 'welch' AS method, welch_t AS t_stat, welch_df AS df2 FROM samples
    UNION ALL
    SELECT *, 'student',
           CASE WHEN welch_t IS NOT NULL THEN (mean1 - mean0)
               / sqrt(((n0 - 1) * variance0 + (n1 - 1) * variance1) / (n0 + n1 - 2) * (1 / n0 + 1 / n1)) END,
           CASE WHEN welch_t IS NOT NULL THEN n0 + n1 - 2 END
    FROM samples
),
tests AS (SELECT *, t_stat ** 2 AS f_stat, 1 AS df1 FROM methods)
SELECT method, n0 AS n_control, n1 AS n_test, mean0 AS mean_control, mean1 AS mean_test, mean1 - mean0 AS diff, t_stat,
       df2 AS df, p_value
FROM ($with_f_p_value)
