-- Sessions and single-action sessions per entry page.
WITH d AS (
    SELECT DISTINCT session_id, action_id, action_time, page_id FROM visit_actions
), s AS (
    SELECT session_id, arg_min_null(page_id, (action_time, action_id)) AS entry_page, count(*) AS n
    FROM d GROUP BY session_id
)
SELECT entry_page, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS bounces,
    count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate
FROM s GROUP BY entry_page
