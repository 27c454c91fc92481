WITH waits AS (
    SELECT step, (epoch_us(times[step]) - epoch_us(times[step - 1])) / 1e6 AS taken
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS step FROM ($shopping_funnel))
    WHERE times[step] <= deadline
)
SELECT step, ['open', 'search', 'view_item', 'add_to_cart', 'purchase'][step] AS step_name, count(*) AS users,
       quantile_cont(taken, 0.25) AS q1_seconds, quantile_cont(taken, 0.5) AS median_seconds,
       quantile_cont(taken, 0.75) AS q3_seconds
FROM waits
GROUP BY step
