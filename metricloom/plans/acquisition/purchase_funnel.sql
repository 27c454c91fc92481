WITH counts AS (
    SELECT coalesce(os, 'unknown') AS os, step,
           ['open', 'search', 'view_item', 'add_to_cart', 'purchase'][step] AS step_name,
           count(*) FILTER (times[step] <= deadline) AS users
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM ($shopping_funnel)) LEFT JOIN app_users USING (user_id)
    GROUP BY ALL
)
SELECT *, users / nullif(lag(users) OVER funnel, 0) AS from_previous, users / first(users) OVER funnel AS from_start
FROM counts
WINDOW funnel AS (PARTITION BY os ORDER BY step)
