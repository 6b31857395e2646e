-- One row per category mention, tagged with its (exclusive) behaviour.
WITH tagged AS (
    SELECT action_id,
        CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
             WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
             WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'payment'
        END AS behavior,
        CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN CAST(click_category_id AS VARCHAR)
             WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN order_category_ids
             WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN pay_category_ids
        END AS ids
    FROM visit_actions
)
SELECT action_id, unnest(CASE
    WHEN behavior = 'click' THEN [ids]
    WHEN regexp_replace(ids, ',+$', '') = '' AND ids <> '' THEN []::VARCHAR[]
    ELSE string_split(regexp_replace(ids, ',+$', ''), ',') END) AS category_id, behavior
FROM tagged WHERE behavior IS NOT NULL
