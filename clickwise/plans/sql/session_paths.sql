-- Each session's pages in time order, NULL pages kept.
SELECT session_id,
    list(page_id ORDER BY action_time, action_id) AS pages,
    CAST(count(*) AS BIGINT) AS n_actions,
    min(action_time) AS first_time, max(action_time) AS last_time
FROM visit_actions GROUP BY session_id
