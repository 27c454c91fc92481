SELECT * EXCLUDE (ctr)
FROM (
    SELECT ts::DATE AS day, count(*) AS events, $feed_figures,
           count(*) FILTER (received_at < '2024-06-15') AS first_load_events,
           count(DISTINCT received_at < '2024-06-15') AS writes
    FROM (SELECT DISTINCT * FROM feed_actions)
    GROUP BY day
)
