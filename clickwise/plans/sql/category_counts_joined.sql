-- Counters of every category, independent counting.
WITH pieces AS (
    SELECT 'click' AS behavior, [CAST(click_category_id AS VARCHAR)] AS ids FROM visit_actions
    WHERE click_category_id IS NOT NULL AND click_category_id <> -1
    UNION ALL
    SELECT 'order', CASE WHEN regexp_replace(order_category_ids, ',+$', '') = '' AND order_category_ids <> '' THEN []::VARCHAR[]
        ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END
    FROM visit_actions WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null'
    UNION ALL
    SELECT 'payment', CASE WHEN regexp_replace(pay_category_ids, ',+$', '') = '' AND pay_category_ids <> '' THEN []::VARCHAR[]
        ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END
    FROM visit_actions WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> 'null'
), mentions AS (
    SELECT behavior, unnest(ids) AS category_id FROM pieces
)
SELECT category_id,
    CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS click_count,
    CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS order_count,
    CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS pay_count
FROM mentions
GROUP BY category_id
