WITH acquired AS (
    SELECT i.channel, count(DISTINCT i.user_id) AS installers, count(DISTINCT p.user_id) AS payers,
           sum(amount_cents) AS revenue
    FROM ($first_installs) i
    LEFT JOIN (SELECT DISTINCT * FROM app_events WHERE event_type = 'purchase') p
        ON p.user_id = i.user_id AND ts >= install_ts
    GROUP BY i.channel
),
spent AS (
    SELECT $channel_name AS channel, sum(cost_cents)::BIGINT AS cost_cents
    FROM (SELECT DISTINCT * FROM channel_costs) GROUP BY ALL
)
SELECT channel, coalesce(installers, 0) AS users, coalesce(payers, 0) AS buyers,
       coalesce(revenue, 0)::BIGINT AS revenue_cents,
       payers / installers AS conversion, revenue_cents / installers AS revenue_per_user, cost_cents,
       cost_cents / installers AS cost_per_user, (revenue_cents - cost_cents) / nullif(cost_cents, 0) AS roi,
       CASE WHEN users > 0 THEN dense_rank() OVER (ORDER BY payers / installers DESC NULLS LAST) END AS channel_rank
FROM acquired FULL JOIN spent USING (channel)
