WITH plan AS (
    SELECT *, sum(weight) OVER (PARTITION BY experiment)::BIGINT AS buckets,
           sum(weight) OVER (PARTITION BY experiment ORDER BY arm) AS last_bucket
    FROM experiment_arms WHERE weight > 0
)
SELECT experiment, user_id, ('0x' || md5(experiment || ':' || user_id)[:8])::BIGINT % buckets AS bucket, arm
FROM app_users JOIN plan
    ON ('0x' || md5(experiment || ':' || user_id)[:8])::BIGINT % buckets
        BETWEEN last_bucket - weight AND last_bucket - 1
