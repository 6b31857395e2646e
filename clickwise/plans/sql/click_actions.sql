-- Action rows that hold a click.
SELECT * FROM visit_actions WHERE click_category_id IS NOT NULL AND click_category_id <> -1
