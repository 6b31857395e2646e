-- Rows on each page of the path 1..7 but the last.
SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM visit_actions WHERE page_id IN (1, 2, 3, 4, 5, 6) GROUP BY 1
