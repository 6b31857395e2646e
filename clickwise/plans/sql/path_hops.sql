-- Every occurrence of a path 1..7 hop between adjacent rows of a session.
WITH ordered AS (
    SELECT session_id, page_id, lead(page_id) OVER w AS next_page, lead(action_id) OVER w AS next_id
    FROM visit_actions
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)
)
SELECT session_id, page_id AS from_page, next_page AS to_page
FROM ordered JOIN (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS p(from_page, to_page)
    ON p.from_page = ordered.page_id AND p.to_page = ordered.next_page
WHERE next_id IS NOT NULL
