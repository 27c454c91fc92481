WITH members AS (
    SELECT user_id, date_trunc('week', install_ts)::DATE AS cohort_week, unnest(range(9))::INT AS age
    FROM ($first_installs) WHERE install_ts < '2024-07-01'
),
active AS (
    SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week
    FROM app_events WHERE event_type NOT IN ('ad_click', 'install')
),
cells AS (
    SELECT cohort_week, age, count(*) AS cohort_size,
           CASE WHEN cohort_week + 7 * age < '2024-07-01' THEN count(week) / count(*) END AS share
    FROM members m LEFT JOIN active a ON a.user_id = m.user_id AND week = cohort_week + 7 * age
    GROUP BY cohort_week, age
)
SELECT cohort_week, cohort_size, s[1] AS week_0, s[2] AS week_1, s[3] AS week_2, s[4] AS week_3, s[5] AS week_4,
       s[6] AS week_5, s[7] AS week_6, s[8] AS week_7, s[9] AS week_8
FROM (SELECT cohort_week, cohort_size, list(share ORDER BY age) AS s FROM cells GROUP BY ALL)
