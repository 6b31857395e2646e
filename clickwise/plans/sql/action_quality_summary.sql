-- One row of data-quality counters.
WITH d AS (
    SELECT DISTINCT * FROM visit_actions
), f AS (
    SELECT *,
        CAST(click_category_id IS NOT NULL AND click_category_id <> -1 AS INT)
        + CAST(order_category_ids IS NOT NULL AND order_category_ids <> 'null' AS INT)
        + CAST(pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' AS INT) AS nb,
        search_keyword IS NOT NULL AND search_keyword <> 'null' AS searched
    FROM d
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM visit_actions) AS total_rows,
    CAST(count(*) AS BIGINT) AS distinct_actions,
    (SELECT CAST(count(*) AS BIGINT) FROM visit_actions) - CAST(count(*) AS BIGINT) AS replay_rows,
    CAST(count(*) FILTER (WHERE nb >= 2) AS BIGINT) AS multi_behavior,
    CAST(count(*) FILTER (WHERE nb = 0 AND NOT searched) AS BIGINT) AS no_behavior,
    CAST(count(*) FILTER (WHERE received_at > CAST(action_time AS TIMESTAMP) + INTERVAL 1 HOUR) AS BIGINT) AS late_rows,
    CAST(count(*) FILTER (WHERE search_keyword IS NULL OR click_category_id IS NULL OR order_category_ids IS NULL
        OR pay_category_ids IS NULL) AS BIGINT) AS null_sentinels,
    CAST(count(*) FILTER (WHERE date <> substr(action_time, 1, 10)) AS BIGINT) AS date_mismatch
FROM f
