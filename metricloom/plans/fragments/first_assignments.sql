SELECT * FROM assignments
QUALIFY row_number() OVER (PARTITION BY experiment, user_id ORDER BY assigned_ts, arm) = 1
