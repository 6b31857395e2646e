-- Clicks per category.
SELECT CAST(click_category_id AS VARCHAR) AS category_id, CAST(count(*) AS BIGINT) AS click_count
FROM visit_actions WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY 1
