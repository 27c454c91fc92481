WITH days AS (
    SELECT range::DATE AS day, $feed_figures, count(DISTINCT post_id) AS posts
    FROM range(DATE '2024-06-23', DATE '2024-07-01', INTERVAL 1 DAY)
    LEFT JOIN (SELECT DISTINCT * FROM feed_actions) ON ts::DATE = range::DATE
    GROUP BY day
)
SELECT *, (day = '2024-06-30')::BIGINT AS outbox_messages,
       CASE WHEN day = '2024-06-30' THEN concat_ws(
           chr(10), 'Daily feed report for ' || day, 'users: ' || users, 'views: ' || views, 'likes: ' || likes,
           'ctr: ' || CASE WHEN ctr IS NULL THEN 'n/a' WHEN ctr = floor(ctr) THEN ctr::BIGINT::VARCHAR
                           ELSE printf('%.4f', round(ctr, 4)) END,
           'posts: ' || posts
       ) END AS body
FROM days
