WITH baselines AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY bucket) - 1 AS hours_before,
           avg(value) OVER day AS mean, stddev_samp(value) OVER day AS sd,
           quantile_cont(value, 0.25) OVER day AS q1, quantile_cont(value, 0.75) OVER day AS q3,
           median(value) OVER same_hour AS usual
    FROM ($hourly_series) WHERE metric NOT IN ('ctr', 'senders')
    WINDOW day AS (PARTITION BY metric ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
           same_hour AS (PARTITION BY metric, hour(bucket) ORDER BY bucket ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
ranges AS (
    SELECT *, unnest(['sigma', 'iqr', 'seasonal']) AS detector, unnest([24, 24, 168]) AS hours_needed,
           unnest([mean - 3 * sd, q1 - 1.5 * (q3 - q1), 0.5 * usual]) AS low,
           unnest([mean + 3 * sd, q3 + 1.5 * (q3 - q1), 1.5 * usual]) AS high
    FROM baselines
),
sides AS (
    SELECT metric, detector, bucket,
           CASE WHEN hours_before < hours_needed THEN 'calm' WHEN value > high + 1e-9 THEN 'burst'
                WHEN value < low - 1e-9 THEN 'outage' ELSE 'calm' END AS kind,
           hours_before - row_number() OVER (PARTITION BY metric, detector, kind ORDER BY bucket) AS run
    FROM ranges
),
tickets AS (
    SELECT DISTINCT * FROM incidents
    WHERE kind IN ('outage', 'burst') AND start_ts < end_ts AND start_ts < '2024-07-01' AND end_ts > '2024-05-01'
),
hours AS (
    SELECT s.*, incident_id, epoch(bucket + INTERVAL 1 HOUR - start_ts) / 60 AS minutes,
           bucket = min(bucket) OVER (PARTITION BY detector, incident_id) AS is_first
    FROM sides s LEFT JOIN tickets t
        ON s.metric = t.metric AND s.kind = t.kind AND start_ts < bucket + INTERVAL 1 HOUR AND bucket < end_ts
),
counts AS (
    SELECT metric, detector, count(DISTINCT (kind, run)) FILTER (kind <> 'calm') AS alerts,
           count(DISTINCT (kind, run)) FILTER (incident_id IS NOT NULL) AS true_alerts,
           (SELECT count(*) FROM tickets t WHERE t.metric = h.metric) AS incidents,
           count(DISTINCT incident_id) AS detected, avg(minutes) FILTER (is_first) AS mean_delay_minutes
    FROM hours h GROUP BY metric, detector
)
SELECT * EXCLUDE (mean_delay_minutes), true_alerts / nullif(alerts, 0) AS "precision",
       detected / nullif(incidents, 0) AS recall, mean_delay_minutes
FROM counts
