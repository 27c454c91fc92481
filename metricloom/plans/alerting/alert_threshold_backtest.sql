WITH baselines AS (
    SELECT *, avg(value) OVER earlier AS mean, stddev_samp(value) OVER earlier AS sd,
           quantile_cont(value, 0.25) OVER earlier AS q1, quantile_cont(value, 0.75) OVER earlier AS q3
    FROM (SELECT *, unnest([24, 168]) AS baseline_hours FROM ($hourly_series) WHERE metric NOT IN ('ctr', 'senders'))
    WINDOW earlier AS (
        PARTITION BY metric, baseline_hours ORDER BY bucket ROWS BETWEEN baseline_hours PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = baseline_hours
),
ranges AS (
    SELECT *, unnest(['sigma_2', 'sigma_3', 'sigma_4', 'iqr_1.5', 'iqr_3']) AS detector,
           unnest([mean - 2 * sd, mean - 3 * sd, mean - 4 * sd, q1 - 1.5 * (q3 - q1), q1 - 3 * (q3 - q1)]) AS low,
           unnest([mean + 2 * sd, mean + 3 * sd, mean + 4 * sd, q3 + 1.5 * (q3 - q1), q3 + 3 * (q3 - q1)]) AS high
    FROM baselines
),
sides AS (SELECT *, CASE WHEN value > high + 1e-9 THEN 1 WHEN value < low - 1e-9 THEN -1 ELSE 0 END AS side FROM ranges)
SELECT metric, baseline_hours, detector, count(*) AS scored, count(*) FILTER (side <> 0) AS anomalies,
       count(*) FILTER (side <> 0 AND side <> side_before) AS alerts
FROM (
    SELECT *, lag(side, 1, 0) OVER (PARTITION BY metric, baseline_hours, detector ORDER BY bucket) AS side_before
    FROM sides
)
GROUP BY ALL
