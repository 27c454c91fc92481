SELECT from_segment, to_segment, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT coalesce(max(segment) FILTER (as_of = '2024-04-01'), 'none') AS from_segment,
           max(segment) FILTER (as_of = '2024-07-01') AS to_segment
    FROM ($rfm_by_quarter) GROUP BY user_id
)
GROUP BY from_segment, to_segment
