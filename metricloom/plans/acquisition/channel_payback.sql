WITH members AS (
    SELECT *, date_trunc('month', install_ts)::DATE AS cohort,
           unnest(range(date_diff('month', install_ts, DATE '2024-07-01'))) AS age_months
    FROM ($first_installs)
),
spent AS (
    SELECT $channel_name AS channel, date_trunc('month', cost_date)::DATE AS cohort,
           sum(cost_cents)::BIGINT AS cost_cents
    FROM (SELECT DISTINCT * FROM channel_costs) GROUP BY ALL
)
SELECT channel, cohort, age_months, count(DISTINCT m.user_id) AS users, cost_cents,
       coalesce(sum(amount_cents), 0)::BIGINT AS cumulative_cents, cumulative_cents >= cost_cents AS paid_back
FROM members m
LEFT JOIN spent USING (channel, cohort)
LEFT JOIN (SELECT DISTINCT event_id, user_id, ts, amount_cents FROM app_events WHERE event_type = 'purchase') p
    ON p.user_id = m.user_id AND ts >= install_ts AND date_diff('month', cohort, ts) <= age_months
GROUP BY channel, cohort, age_months, cost_cents
