-- Runs of three to five directly following pages that a hundredth of all sessions hold.
WITH d AS (
    SELECT DISTINCT action_id, session_id, action_time, page_id FROM visit_actions
), next AS (
    SELECT session_id, page_id AS a, lead(page_id, 1) OVER w AS b, lead(page_id, 2) OVER w AS c,
        lead(page_id, 3) OVER w AS d, lead(page_id, 4) OVER w AS e
    FROM d WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)
), runs AS (
    SELECT session_id, 3 AS n_pages, a || ',' || b || ',' || c AS pages FROM next
    UNION ALL
    SELECT session_id, 4, a || ',' || b || ',' || c || ',' || d FROM next
    UNION ALL
    SELECT session_id, 5, a || ',' || b || ',' || c || ',' || d || ',' || e FROM next
), total AS (
    SELECT count(DISTINCT session_id) AS s FROM visit_actions
)
SELECT pages, n_pages, count(DISTINCT session_id) AS sessions, count(*) AS hits,
    count(DISTINCT session_id) / any_value(s) AS session_share
FROM runs, total WHERE pages IS NOT NULL
GROUP BY pages, n_pages
HAVING 100 * count(DISTINCT session_id) >= any_value(s)
