WITH posts AS (
    SELECT ts::DATE AS day, post_id, $feed_figures, count(DISTINCT user_id) FILTER (action = 'view') AS reach
    FROM (SELECT DISTINCT * FROM feed_actions WHERE post_id IS NOT NULL) GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY views DESC, post_id) AS post_rank, post_id, views, likes,
       reach,
       views / sum(views) OVER (PARTITION BY day) AS view_share
FROM posts WHERE views > 0
QUALIFY post_rank <= 10
