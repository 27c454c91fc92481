WITH judged AS (
    SELECT *, avg(value) OVER earlier AS mean, stddev_samp(value) OVER earlier AS sd,
           count(value) OVER earlier AS known, CASE WHEN value > mean THEN 'up' ELSE 'down' END AS direction
    FROM ($hourly_series)
    WINDOW earlier AS (PARTITION BY metric ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
anomalies AS (
    SELECT *, bucket - to_hours(row_number() OVER (PARTITION BY metric, direction ORDER BY bucket)) AS run
    FROM judged WHERE known = 24 AND abs(value - mean) > 3 * sd + 1e-9
),
runs AS (
    SELECT metric, min(bucket) AS run_start, max(bucket) + INTERVAL 1 HOUR AS run_end, direction,
           max(abs(value - mean)) AS max_deviation,
           list_append(arg_min([value, mean - 3 * sd, mean + 3 * sd], bucket), max_deviation) AS figures
    FROM anomalies GROUP BY metric, direction, run
)
SELECT metric, run_start, run_end, direction, max_deviation,
       $alert_text || '; largest deviation ' || shown[4] AS message
FROM (SELECT *, $figures_as_text AS shown FROM runs)
