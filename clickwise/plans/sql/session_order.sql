-- Every action numbered by its position in its session.
SELECT session_id,
    CAST(row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS BIGINT) AS step,
    action_id, page_id, action_time
FROM visit_actions
