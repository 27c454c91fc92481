SELECT day, count(DISTINCT user_id) FILTER (active_on = day) AS dau,
       count(DISTINCT user_id) FILTER (active_on > day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       dau / nullif(users_7d, 0) AS stickiness_7d, dau / nullif(users_30d, 0) AS stickiness_30d
FROM (SELECT range::DATE AS day FROM range(DATE '2024-05-01', DATE '2024-07-01', INTERVAL 1 DAY))
LEFT JOIN (SELECT DISTINCT user_id, ts::DATE AS active_on FROM ($service_use)) ON active_on BETWEEN day - 29 AND day
GROUP BY day
