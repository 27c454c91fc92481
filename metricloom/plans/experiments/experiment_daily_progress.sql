WITH units AS (SELECT * FROM ($first_assignments) WHERE experiment = 'premium_price'),
billed AS (
    SELECT * FROM units JOIN (SELECT DISTINCT * FROM payments) USING (user_id)
    WHERE product = 'premium' AND ts >= assigned_ts
),
grid AS (
    SELECT arm, unnest(range(first_day, DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT arm, min(assigned_ts::DATE) OVER () AS first_day FROM units)
),
figures AS (
    SELECT arm, day,
           (SELECT count(*) FROM units WHERE arm = g.arm AND assigned_ts::DATE <= day) AS users,
           (SELECT count(DISTINCT user_id) FROM billed WHERE arm = g.arm AND ts::DATE <= day AND amount_cents > 0)
               AS payers,
           (SELECT coalesce(sum(amount_cents), 0) FROM billed WHERE arm = g.arm AND ts::DATE <= day)::BIGINT
               AS revenue_cents
    FROM grid g
)
SELECT *, revenue_cents / nullif(users, 0) AS arpu FROM figures
