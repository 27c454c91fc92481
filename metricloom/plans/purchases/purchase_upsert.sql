WITH winners AS (
    SELECT * FROM ($typed_changes)
    WHERE op = 'delete' OR (op = 'upsert' AND ts IS NOT NULL AND amount_cents IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT order_id, user_id, ts, status, amount_cents, change_id AS last_change_id FROM winners WHERE op = 'upsert'
UNION ALL
SELECT order_id, user_id, ts, status, amount_cents, NULL FROM purchases ANTI JOIN winners USING (order_id)
