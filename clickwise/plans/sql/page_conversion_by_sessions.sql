-- Path 1..7 hops counted in sessions that make them, over page views.
WITH ordered AS (
    SELECT *,
        lead(page_id) OVER w AS next_page,
        lead(action_id) OVER w AS next_id,
        row_number() OVER w AS step
    FROM visit_actions
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)
), hops AS (
    SELECT page_id AS from_page, next_page AS to_page, CAST(count(DISTINCT session_id) AS BIGINT) AS hop_sessions
    FROM ordered JOIN (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS p(from_page, to_page) ON p.from_page = ordered.page_id AND p.to_page = ordered.next_page
    WHERE next_id IS NOT NULL
    GROUP BY 1, 2
), views AS (
    SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM visit_actions GROUP BY page_id
)
SELECT h.from_page, h.to_page, h.hop_sessions, v.page_views, h.hop_sessions / v.page_views AS conversion_rate
FROM hops h JOIN views v ON v.page_id = h.from_page
