-- Occurrences of each path 1..7 hop over all sessions.
SELECT from_page, to_page, hop_count FROM (
WITH ordered AS (
    SELECT *,
        lead(page_id) OVER w AS next_page,
        lead(action_id) OVER w AS next_id,
        row_number() OVER w AS step
    FROM visit_actions
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)
), path_hops AS (
    SELECT DISTINCT path_id, pages[i] AS from_page, pages[i + 1] AS to_page
    FROM funnel_paths, range(1, len(pages)) AS r(i)
), counts AS (
    SELECT page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
    FROM ordered WHERE next_id IS NOT NULL GROUP BY 1, 2
), views AS (
    SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM visit_actions GROUP BY page_id
)
SELECT p.path_id, c.from_page, c.to_page, c.hop_count, v.page_views, c.hop_count / v.page_views AS conversion_rate
FROM path_hops p
JOIN counts c ON c.from_page = p.from_page AND c.to_page = p.to_page
JOIN views v ON v.page_id = c.from_page
) WHERE path_id = 1
