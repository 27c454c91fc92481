WITH installs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS nth
    FROM (SELECT DISTINCT event_id, user_id, ts FROM app_events WHERE event_type = 'install')
)
SELECT *, sum(first_installs) OVER (ORDER BY month)::BIGINT AS installed_base
FROM (
    SELECT date_trunc('month', ts)::DATE AS month, count(user_id) FILTER (nth = 1) AS first_installs,
           count(user_id) FILTER (nth > 1) AS reinstalls, count(*) FILTER (user_id IS NULL) AS anonymous_installs
    FROM installs GROUP BY month
)
