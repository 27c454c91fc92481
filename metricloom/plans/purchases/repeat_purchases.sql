SELECT user_id, count(*) AS orders, count(*) = 1 AS one_time_buyer, min(ts)::DATE AS first_date,
       max(ts)::DATE AS last_date,
       (last_date - first_date) / nullif(count(*) - 1, 0) AS mean_gap_days,
       list(ts::DATE ORDER BY ts)[2] - first_date AS days_to_second
FROM purchases WHERE status = 'delivered' AND user_id IS NOT NULL
GROUP BY user_id
