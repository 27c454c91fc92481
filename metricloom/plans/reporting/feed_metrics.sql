SELECT grain, period_start, users, posts, views, likes, ctr
FROM (
    SELECT grain, date_trunc(grain, ts)::DATE AS period_start, $feed_figures, count(DISTINCT post_id) AS posts
    FROM (SELECT DISTINCT *, unnest(['day', 'week', 'month']) AS grain FROM feed_actions)
    GROUP BY ALL
)
