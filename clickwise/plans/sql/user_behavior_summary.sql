-- One activity row per known user over distinct actions.
WITH d AS (
    SELECT DISTINCT * FROM visit_actions WHERE user_id IS NOT NULL
), b AS (
    SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
         WHEN search_keyword IS NOT NULL AND search_keyword <> 'null' THEN 'search' END AS behavior FROM d
)
SELECT user_id, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS actions,
    CAST(count(*) FILTER (WHERE behavior = 'search') AS BIGINT) AS searches,
    CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS payments,
    min(action_time) AS first_time, max(action_time) AS last_time
FROM b GROUP BY user_id
