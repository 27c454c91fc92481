SELECT order_id, change_id, op, user_id, ts, status, amount_cents,
       coalesce(trim(ts_text, ' '), '') <> '' AND ts IS NULL AS bad_ts,
       coalesce(trim(amount_text, ' '), '') <> '' AND amount_cents IS NULL AS bad_amount
FROM ($typed_changes)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
