-- Average and longest stay on each page before the session's next action.
WITH d AS (
    SELECT DISTINCT session_id, action_id, action_time, page_id FROM visit_actions
), ordered AS (
    SELECT *, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS next_time
    FROM d
)
SELECT page_id, CAST(count(*) AS BIGINT) AS dwell_count,
    avg(date_diff('second', CAST(action_time AS TIMESTAMP), CAST(next_time AS TIMESTAMP))) AS avg_dwell_seconds,
    CAST(max(date_diff('second', CAST(action_time AS TIMESTAMP), CAST(next_time AS TIMESTAMP))) AS BIGINT) AS max_dwell_seconds
FROM ordered WHERE next_time IS NOT NULL AND page_id IS NOT NULL
GROUP BY page_id
