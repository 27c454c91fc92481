WITH ranked AS (
    SELECT arm, count(*) OVER (PARTITION BY ctr) AS tied, rank() OVER (ORDER BY ctr) + (tied - 1) / 2 AS mid_rank
    FROM ($viewer_ctr) WHERE experiment = 'feed_ranker' AND arm IN ('control', 'test')
),
tests AS (
    SELECT count(*) FILTER (arm = 'control') AS n_control, count(*) FILTER (arm = 'test') AS n_test, count(*) AS n,
           coalesce(sum(mid_rank) FILTER (arm = 'test'), 0) - n_test * (n_test + 1) / 2 AS u_stat,
           u_stat - n_control * n_test / 2 AS excess,
           CASE WHEN n_control > 0 AND n_test > 0 AND max(tied) < n THEN sign(excess) * greatest(abs(excess) - 0.5, 0)
               / sqrt(n_control * n_test / 12 * (n + 1 - sum(tied * tied - 1) / n / (n - 1))) END AS z,
           z * z AS chi_square, 1 AS df
    FROM ranked
)
SELECT n_control, n_test, u_stat, z, p_value FROM ($with_chi_square_p_value)
