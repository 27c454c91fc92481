WITH plan AS (
    SELECT experiment, arm, arm = min(arm) OVER (PARTITION BY experiment) AS control FROM experiment_arms WHERE weight > 0
), units AS (
    SELECT * FROM ($first_assignments) SEMI JOIN plan USING (experiment, arm)
), days AS (
    SELECT experiment, unnest(generate_series(min(assigned_ts)::DATE, DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM units GROUP BY experiment
), looks AS (
    SELECT * FROM plan JOIN days USING (experiment), (VALUES ('revenue'), ('likes')) metrics (metric)
), facts AS (
    SELECT 'revenue' AS metric, payment_id, user_id, ts, amount_cents AS amount FROM payments
    UNION SELECT 'likes', event_id, user_id, ts, 1 FROM feed_actions WHERE action = 'like'
), figures AS (
    SELECT looks.*, units.user_id, CASE WHEN units.user_id IS NOT NULL THEN coalesce(sum(amount), 0)::DOUBLE END AS figure
    FROM looks
    LEFT JOIN units ON units.experiment = looks.experiment AND units.arm = looks.arm AND assigned_ts::DATE <= day
    LEFT JOIN facts
        ON facts.user_id = units.user_id AND facts.metric = looks.metric AND ts >= assigned_ts AND ts::DATE <= day
    GROUP BY looks.experiment, looks.arm, control, day, looks.metric, units.user_id
), moments AS (
    SELECT experiment, arm, control, metric, day, count(figure) AS n, avg(figure) AS mean,
        if(min(figure) < max(figure), var_samp(figure), 0) AS variance
    FROM figures GROUP BY ALL
), pairs AS (
    SELECT experiment, a.arm, metric, day, c.n AS n_control, a.n AS n_arm, a.mean AS a, c.mean AS c,
        CASE WHEN least(a.n, c.n) > 1 THEN nullif(greatest(a.variance, c.variance), 0)
            * (1 + 1000 / (a.n + c.n)) * ln((1 + (a.n + c.n) / 1000) / 0.0025) END AS reach
    FROM moments a JOIN moments c USING (experiment, metric, day)
    WHERE c.control AND NOT a.control
), parabolas AS (
    SELECT *, c * c - reach / n_control AS bend,
        CASE WHEN bend > 0 THEN sqrt(a * a * c * c - bend * (a * a - reach / n_arm)) END AS root
    FROM pairs
)
SELECT experiment, arm, metric, day, n_control, n_arm, a / nullif(c, 0) - 1 AS lift,
    (a * c - root) / bend - 1 AS lift_low, (a * c + root) / bend - 1 AS lift_high,
    min(day) FILTER ((a - c) ^ 2 > reach * (1 / n_arm + 1 / n_control))
        OVER (PARTITION BY experiment, arm, metric ORDER BY day) AS stop_day
FROM parabolas
