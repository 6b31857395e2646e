-- Every adjacent pair of actions of every session.
WITH ordered AS (
    SELECT *,
        lead(page_id) OVER w AS next_page,
        lead(action_id) OVER w AS next_id,
        row_number() OVER w AS step
    FROM visit_actions
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)
)
SELECT session_id, CAST(step AS BIGINT) AS step, page_id AS from_page, next_page AS to_page
FROM ordered WHERE next_id IS NOT NULL
