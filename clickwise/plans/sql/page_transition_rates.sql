-- Counts and rates of every observed hop between two known pages.
WITH ordered AS (
    SELECT *,
        lead(page_id) OVER w AS next_page,
        lead(action_id) OVER w AS next_id,
        row_number() OVER w AS step
    FROM visit_actions
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)
), hops AS (
    SELECT page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
    FROM ordered WHERE next_id IS NOT NULL AND page_id IS NOT NULL AND next_page IS NOT NULL
    GROUP BY 1, 2
), views AS (
    SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM visit_actions GROUP BY page_id
)
SELECT h.from_page, h.to_page, h.hop_count, v.page_views, h.hop_count / v.page_views AS conversion_rate
FROM hops h JOIN views v ON v.page_id = h.from_page
