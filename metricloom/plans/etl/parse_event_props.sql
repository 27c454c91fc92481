WITH payloads AS (
    SELECT DISTINCT event_id, props,
           CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT' THEN props END END AS payload
    FROM app_events
)
SELECT event_id,
       CASE WHEN coalesce(props, '') = '' THEN 'missing' WHEN payload IS NULL THEN 'malformed' ELSE 'ok' END
           AS props_state,
       payload ->> 'app_version' AS app_version,
       payload -> 'device' ->> 'locale' AS locale,
       CASE WHEN regexp_full_match(payload ->> 'load_ms', '[0-9]{1,9}') THEN (payload ->> 'load_ms')::BIGINT END
           AS load_ms,
       (payload ->> 'load_ms') IS NOT NULL AND load_ms IS NULL AS bad_load_ms
FROM payloads
