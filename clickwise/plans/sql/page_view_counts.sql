-- Views, distinct sessions and distinct actions per page.
SELECT page_id, CAST(count(*) AS BIGINT) AS page_views, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
    CAST(count(DISTINCT action_id) AS BIGINT) AS unique_actions
FROM visit_actions WHERE page_id IS NOT NULL GROUP BY page_id
