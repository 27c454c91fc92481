SELECT install_ts::DATE AS cohort_day, count(DISTINCT i.user_id) AS installs, count(DISTINCT p.user_id) AS converted,
       converted / installs AS conversion, cohort_day <= '2024-06-23' AS fully_observed
FROM ($first_installs) i
LEFT JOIN (FROM app_events WHERE event_type = 'purchase' AND ts < '2024-07-01') p
    ON p.user_id = i.user_id AND ts BETWEEN install_ts AND install_ts + INTERVAL 168 HOUR
WHERE install_ts < '2024-07-01'
GROUP BY cohort_day
