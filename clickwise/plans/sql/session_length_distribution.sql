-- Number of sessions per count of distinct actions.
WITH s AS (
    SELECT session_id, count(DISTINCT action_id) AS n FROM visit_actions GROUP BY session_id
)
SELECT CAST(n AS BIGINT) AS n_actions, CAST(count(*) AS BIGINT) AS sessions FROM s GROUP BY n
