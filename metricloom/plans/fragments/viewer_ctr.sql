-- The CTR since assignment of each user who viewed anything, per experiment.
SELECT experiment, user_id, arm, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / views AS ctr
FROM ($first_assignments) JOIN (SELECT DISTINCT * FROM feed_actions) USING (user_id)
WHERE ts >= assigned_ts AND ts < '2024-07-01'
GROUP BY experiment, user_id, arm
HAVING views > 0
