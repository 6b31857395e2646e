-- Sessions that reach each step of every funnel path in order, each step taken as early as possible.
WITH RECURSIVE visits AS (
    SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS pos
    FROM (SELECT DISTINCT session_id, page_id, action_time, action_id FROM visit_actions)
), reached AS (
    SELECT path_id, 1 AS step, session_id, min(pos) AS pos
    FROM funnel_paths JOIN visits ON page_id = pages[1] GROUP BY path_id, session_id
    UNION ALL
    SELECT path_id, step, session_id, pos FROM (
        SELECT r.path_id, r.step + 1 AS step, r.session_id, min(visits.pos) AS pos
        FROM reached r JOIN funnel_paths USING (path_id)
        JOIN visits ON visits.session_id = r.session_id AND visits.page_id = pages[r.step + 1] AND visits.pos > r.pos
        GROUP BY ALL
    )
), counts AS (
    SELECT path_id, step, count(*) AS sessions FROM reached GROUP BY ALL
), steps AS (
    SELECT path_id, unnest(range(1, len(pages) + 1)) AS step, unnest(pages) AS page_id FROM funnel_paths
), filled AS (
    SELECT path_id, step, page_id, coalesce(sessions, 0) AS sessions FROM steps LEFT JOIN counts USING (path_id, step)
)
SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY path_id ORDER BY step), 0) AS step_rate FROM filled
