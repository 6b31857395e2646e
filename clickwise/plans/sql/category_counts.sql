-- Counters of every category named in visit_actions, exclusive counting.
WITH tagged AS (
    SELECT
        CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
             WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
             WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
        END AS behavior,
        CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN CAST(click_category_id AS VARCHAR)
             WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN order_category_ids
             WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN pay_category_ids
        END AS ids
    FROM visit_actions
), mentions AS (
    SELECT behavior, unnest(CASE
        WHEN behavior = 'click' THEN [ids]
        WHEN regexp_replace(ids, ',+$', '') = '' AND ids <> '' THEN []::VARCHAR[]
        ELSE string_split(regexp_replace(ids, ',+$', ''), ',') END) AS category_id
    FROM tagged WHERE behavior IS NOT NULL
)
SELECT category_id,
    CAST(count(*) FILTER (WHERE behavior = 'click') AS BIGINT) AS click_count,
    CAST(count(*) FILTER (WHERE behavior = 'order') AS BIGINT) AS order_count,
    CAST(count(*) FILTER (WHERE behavior = 'payment') AS BIGINT) AS pay_count
FROM mentions
GROUP BY category_id
