-- Distinct actions received more than an hour after they happened.
WITH d AS (SELECT DISTINCT * FROM visit_actions)
SELECT action_id, session_id, action_time, received_at,
    CAST(floor(date_diff('microsecond', CAST(action_time AS TIMESTAMP), received_at) / 1000000) AS BIGINT) AS delay_seconds,
    date <> substr(action_time, 1, 10) AS date_mismatch
FROM d
WHERE received_at > CAST(action_time AS TIMESTAMP) + INTERVAL 1 HOUR
