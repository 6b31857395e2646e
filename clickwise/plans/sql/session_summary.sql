-- One summary row per session over distinct actions.
WITH d AS (
    SELECT DISTINCT * FROM visit_actions
), b AS (
    SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
         WHEN search_keyword IS NOT NULL AND search_keyword <> 'null' THEN 'search' END AS behavior
    FROM d
)
SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
    CAST(date_diff('second', CAST(min(action_time) AS TIMESTAMP), CAST(max(action_time) AS TIMESTAMP)) AS BIGINT) AS duration_seconds,
    CAST(count(*) AS BIGINT) AS n_actions,
    CAST(count(*) FILTER (WHERE behavior = 'search') AS BIGINT) AS n_searches,
    CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS n_clicks,
    CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS n_orders,
    CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS n_payments,
    CAST(count(DISTINCT page_id) AS BIGINT) AS n_pages,
    arg_min_null(page_id, (action_time, action_id)) AS entry_page,
    arg_max_null(page_id, (action_time, action_id)) AS exit_page
FROM b GROUP BY session_id
