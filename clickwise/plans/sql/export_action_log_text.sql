-- Writable distinct actions as 13-field, '_'-joined log lines.
WITH d AS (SELECT DISTINCT * FROM visit_actions)
SELECT action_id, concat_ws('_', coalesce(date, 'null'), CAST(user_id AS VARCHAR), coalesce(session_id, 'null'),
    CAST(page_id AS VARCHAR), coalesce(action_time, 'null'), coalesce(search_keyword, 'null'),
    CAST(coalesce(click_category_id, -1) AS VARCHAR), CAST(coalesce(click_product_id, -1) AS VARCHAR),
    coalesce(order_category_ids, 'null'), coalesce(order_product_ids, 'null'),
    coalesce(pay_category_ids, 'null'), coalesce(pay_product_ids, 'null'), CAST(city_id AS VARCHAR)) AS line
FROM d
WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND city_id IS NOT NULL AND coalesce(NOT regexp_matches(date, '[_\r\n]'), true) AND coalesce(NOT regexp_matches(session_id, '[_\r\n]'), true) AND coalesce(NOT regexp_matches(action_time, '[_\r\n]'), true) AND coalesce(NOT regexp_matches(search_keyword, '[_\r\n]'), true) AND coalesce(NOT regexp_matches(order_category_ids, '[_\r\n]'), true) AND coalesce(NOT regexp_matches(order_product_ids, '[_\r\n]'), true) AND coalesce(NOT regexp_matches(pay_category_ids, '[_\r\n]'), true) AND coalesce(NOT regexp_matches(pay_product_ids, '[_\r\n]'), true)
