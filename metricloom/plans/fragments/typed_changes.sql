SELECT *,
       CASE WHEN regexp_full_match(trim(ts_text, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND trim(ts_text, ' ') >= '0001' THEN try_cast(trim(ts_text, ' ') AS TIMESTAMP) END AS ts,
       nullif(lower(trim(status_text, ' ')), '') AS status,
       CASE WHEN regexp_full_match(trim(amount_text, ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
            THEN (trim(amount_text, ' ')::DECIMAL(20, 2) * 100)::BIGINT END AS amount_cents
FROM purchase_changes WHERE order_id IS NOT NULL
