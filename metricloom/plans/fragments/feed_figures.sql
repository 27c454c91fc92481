count(DISTINCT user_id) AS users,
count(*) FILTER (action = 'view') AS views,
count(*) FILTER (action = 'like') AS likes,
count(*) FILTER (action = 'like') / nullif(count(*) FILTER (action = 'view'), 0) AS ctr
