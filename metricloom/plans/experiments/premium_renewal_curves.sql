WITH charges AS (
    SELECT arm, user_id, ts::DATE AS day
    FROM ($first_assignments) JOIN payments USING (user_id)
    WHERE experiment = 'premium_price' AND product = 'premium' AND amount_cents > 0
      AND ts >= assigned_ts AND ts < '2024-07-01'
),
cycles AS (
    SELECT *, first_day + 30 * cycle::INT AS due
    FROM (
        SELECT *, unnest(range(DATE '2024-07-01' - first_day)) AS cycle
        FROM (SELECT arm, user_id, min(day) AS first_day FROM charges GROUP BY ALL)
    )
    WHERE cycle = 0 OR due + 14 < '2024-07-01'
)
SELECT d.arm, cycle, count(DISTINCT d.user_id) AS subscribers, count(DISTINCT c.user_id) AS charged,
       charged / subscribers AS renewal_rate
FROM cycles d LEFT JOIN charges c ON c.user_id = d.user_id AND day BETWEEN due - 15 AND due + 14
GROUP BY d.arm, cycle
