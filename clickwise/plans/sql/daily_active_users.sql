-- Distinct users, sessions and actions per day of the action time.
SELECT substr(action_time, 1, 10) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(DISTINCT action_id) AS BIGINT) AS actions
FROM visit_actions GROUP BY 1
