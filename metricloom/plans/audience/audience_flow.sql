WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week FROM ($service_use)),
firsts AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id)
SELECT week, count(here) AS active, count(*) FILTER (week = first_week) AS new_users,
       count(*) FILTER (here AND was_here) AS retained,
       count(*) FILTER (was_here IS NULL AND week > first_week) AS returned, count(*) FILTER (here IS NULL) AS gone
FROM (SELECT *, true AS here FROM weeks)
FULL JOIN (SELECT user_id, week + 7 AS week, true AS was_here FROM weeks) USING (user_id, week)
JOIN firsts USING (user_id)
WHERE week <= (SELECT max(week) FROM weeks)
GROUP BY week
