WITH units AS (
    SELECT user_id, $feed_figures FROM (SELECT DISTINCT * FROM feed_actions WHERE user_id IS NOT NULL)
    GROUP BY user_id HAVING views > 0
),
draws AS (
    SELECT replicate, ctr AS value, ('0x' || md5('aa' || replicate || ':' || user_id)[:8])::BIGINT % 2 = 1 AS in_test
    FROM (SELECT *, unnest(range(200)) AS replicate FROM units)
),
tests AS (
    SELECT replicate, $two_samples, welch_t ** 2 AS f_stat, 1 AS df1, welch_df AS df2
    FROM range(200) numbers(replicate) LEFT JOIN draws USING (replicate)
    GROUP BY replicate
)
SELECT replicate::INT AS replicate, n0 AS n_0, n1 AS n_1, mean0 AS mean_0, mean1 AS mean_1, welch_t AS t_stat,
       welch_df AS df, p_value, p_value < 0.05 AS significant
FROM ($with_f_p_value)
