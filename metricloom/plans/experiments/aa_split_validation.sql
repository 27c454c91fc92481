WITH units AS (
    SELECT experiment, user_id, arm = 'a2' AS in_test, ctr AS value FROM ($viewer_ctr) WHERE arm IN ('a1', 'a2')
),
tests AS (
    SELECT experiment, $two_samples, welch_t ** 2 AS f_stat, 1 AS df1, welch_df AS df2
    FROM (SELECT *, unnest(range(200)) AS replicate FROM units)
    WHERE ('0x' || md5('aa' || replicate || ':' || user_id)[:8])::BIGINT % 10 = 0
    GROUP BY experiment, replicate
)
SELECT experiment, size AS units, count(p_value) AS tested, count(*) FILTER (p_value < 0.05) AS significant,
       significant / nullif(tested, 0) AS share, 0.05 + 3 * sqrt(0.0475 / nullif(tested, 0)) AS allowed_share,
       share <= allowed_share AS splitter_ok
FROM (SELECT experiment, count(*) AS size FROM units GROUP BY experiment)
LEFT JOIN ($with_f_p_value) USING (experiment)
GROUP BY experiment, size
