-- Action rows on any page of the path 1..7 but the last.
SELECT * FROM visit_actions WHERE page_id IN (1, 2, 3, 4, 5, 6)
