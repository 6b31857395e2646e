-- Distinct actions per hour of the action time, split by behaviour.
WITH d AS (
    SELECT DISTINCT * FROM visit_actions
), b AS (
    SELECT substr(action_time, 1, 13) AS hour, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
         WHEN search_keyword IS NOT NULL AND search_keyword <> 'null' THEN 'search' END AS behavior FROM d
)
SELECT hour, CAST(count(*) FILTER (WHERE behavior = 'search') AS BIGINT) AS searches,
    CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS payments,
    CAST(count(*) FILTER (WHERE behavior IS NULL) AS BIGINT) AS other,
    CAST(count(*) AS BIGINT) AS total
FROM b GROUP BY hour
