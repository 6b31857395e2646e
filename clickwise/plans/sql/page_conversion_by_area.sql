-- Path 1..7 single-hop rates per city area of the hop's source row.
WITH located AS (
    SELECT v.*, c.area FROM visit_actions v LEFT JOIN cities c ON v.city_id = c.city_id
), ordered AS (
    SELECT *,
        lead(page_id) OVER w AS next_page,
        lead(action_id) OVER w AS next_id,
        row_number() OVER w AS step
    FROM located
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)
), hops AS (
    SELECT area, page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
    FROM ordered JOIN (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS p(from_page, to_page) ON p.from_page = ordered.page_id AND p.to_page = ordered.next_page
    WHERE next_id IS NOT NULL
    GROUP BY 1, 2, 3
), views AS (
    SELECT area, page_id, CAST(count(*) AS BIGINT) AS page_views FROM located GROUP BY 1, 2
)
SELECT h.area, h.from_page, h.to_page, h.hop_count, v.page_views, h.hop_count / v.page_views AS conversion_rate
FROM hops h JOIN views v ON v.page_id = h.from_page AND v.area IS NOT DISTINCT FROM h.area
