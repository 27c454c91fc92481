SELECT metric, bucket, value::BIGINT AS value,
       CASE WHEN bucket >= '2024-05-08' THEN median(value) OVER same_hour END AS expected,
       0.5 * expected AS lower_bound, 1.5 * expected AS upper_bound,
       value NOT BETWEEN lower_bound AND upper_bound AS is_anomaly
FROM ($hourly_series)
WHERE metric <> 'ctr'
WINDOW same_hour AS (PARTITION BY metric, hour(bucket) ORDER BY bucket ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
